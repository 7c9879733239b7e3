"""Monthly product sales models, trained with MLlib and evaluated on a holdout of the latest months."""
