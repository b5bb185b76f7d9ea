"""DataFrame -> DataFrame steps of the extraction and scoring job."""
