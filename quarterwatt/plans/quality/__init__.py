"""Jobs that profile the stored series and detect data quality issues."""
