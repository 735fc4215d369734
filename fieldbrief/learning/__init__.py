"""Statistical models of the trial network: regression, resampling, nearest neighbours and clustering."""
