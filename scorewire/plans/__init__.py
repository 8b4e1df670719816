"""Ready jobs taking (spark, folder): archive and commit-log reports, catalog reports, mood models, the service."""
