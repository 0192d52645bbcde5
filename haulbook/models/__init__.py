"""Models that estimate pending accruals, impute missing types and forecast next quarter's volume."""
