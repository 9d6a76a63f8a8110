"""Models that impute missing values in postings and recommend better settings."""
