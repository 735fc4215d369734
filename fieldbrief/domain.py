"""Domain constants shared by all jobs."""

# The untreated control product, and the two nitrogen regimes that every product is tested under.
CONTROL_PRODUCT = "NTC"
FULL_REGIME = "full"
REDUCED_REGIME = "reduced"

NUTRIENTS = ("N", "P", "K", "S")

# The two kinds of page text: a plain summary, and a comparison with the trial's region.
PAGE_KIND = "page"
COMPARISON_KIND = "comparison"
KINDS = (PAGE_KIND, COMPARISON_KIND)

# Page numbers in a trial report.
SETUP_PAGE = 1
SOIL_PAGE = 3
TISSUE_PAGE = 4
FERTILIZER_PAGE = 5
SOIL_REPLICATES_PAGE = 6
STAND_PAGE = 7
FRESH_WEIGHT_PAGE = 9
TISSUE_BY_ARM_PAGE = 10
HARVEST_PAGE = 16
REPORT_PAGES = (
    SETUP_PAGE,
    SOIL_PAGE,
    TISSUE_PAGE,
    FERTILIZER_PAGE,
    SOIL_REPLICATES_PAGE,
    STAND_PAGE,
    FRESH_WEIGHT_PAGE,
    TISSUE_BY_ARM_PAGE,
    HARVEST_PAGE,
)

# Field names for the trial's nitrogen plan, shared by the plot table and the setup page.
FULL_RATE_FIELD = "experiment__fertilizer_total_n_lba_pos_ctl_avg"
REDUCED_RATE_FIELD = "experiment__fertilizer_total_n_lba_neg_ctl_avg"
CUT_PERCENT_FIELD = "experiment__fertilizer_n_lba_percent_diff_of_full"
CUT_BY_TREATMENT_FIELD = "experiment__by_trt_avg_n_lba_diff_of_full"

# Keys on the soil replicates page: the replicate number prefix and the soil test date.
REPLICATE_PREFIX = "Sample_"
SOIL_TEST_DATE_KEY = "Sample Date"

# Key columns. A cohort is a region, an arm is a treatment within a trial, and a folder holds one
# trial's page texts of one kind.
COHORT_KEYS = ["state", "crop"]
COHORT_METRIC_KEYS = [*COHORT_KEYS, "metric"]
COHORT_PAGE_KEYS = [*COHORT_KEYS, "page"]
ARM_KEYS = ["trial_id", "product", "regime"]
TRIAL_PAGE_KEYS = ["trial_id", "page"]
FOLDER_KEYS = ["trial_id", "kind"]
