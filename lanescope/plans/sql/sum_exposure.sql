-- uses: backfill_exposure_years
SELECT * EXCLUDE t FROM backfill_exposure_years WHERE t = 2024
