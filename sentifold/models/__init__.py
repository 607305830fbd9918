"""Models fitted on Spark, one per fold, using that fold's training reviews."""
