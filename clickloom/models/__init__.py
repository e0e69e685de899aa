"""Models trained on the clickstream. Each job trains on data before a cutoff date and scores data from then on."""

DEFAULT_CUTOFF = "2019-11-01"
