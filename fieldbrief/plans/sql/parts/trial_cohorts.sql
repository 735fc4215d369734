SELECT trial_id, state, crop FROM trials WHERE state IS NOT NULL AND crop IS NOT NULL
