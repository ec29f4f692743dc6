"""Football feature engineering: builds one model-ready row per game from plays, schedules and injury reports."""
