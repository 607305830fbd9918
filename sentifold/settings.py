"""Constants shared by all jobs."""

N_FOLDS = 5
FOLDS = tuple(range(N_FOLDS))

# Sentinel values in the ``fold`` and ``model`` columns for rows that cover all folds or models.
ALL_FOLDS = -1
ALL_MODELS = "all"

# The base models whose probabilities are blended and stacked.
NETWORKS = ("recurrent", "causal", "masked")

# The key columns that identify a prediction file.
PREDICTION_FILE_KEY = ("model", "split", "fold")

# Seeds for the stored row order and for per-epoch random sampling, respectively.
SHUFFLE_SEED = 169169961
TRAINING_SEED = 42

# Marks an unlabelled example, or a position that a language model need not predict.
NO_LABEL = -1
