"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from sentifold.plans.blending_sql import MODEL_MEANS
from sentifold.plans.ingestion_sql import DEDUPLICATED_FILES
from sentifold.plans.training_runs_sql import BEST_CHECKPOINTS
from sentifold.plans.validation_sql import OUT_OF_FOLD

STREAM_INGEST_REVIEWS = DEDUPLICATED_FILES

STREAM_BEST_CHECKPOINTS = BEST_CHECKPOINTS

STREAM_ENSEMBLE_AVERAGE = f"""
select review_id, n_predictions, (2 * masked + 3 * recurrent + 2 * causal) / 7 as probability,
    (probability > 0.5)::int as category
from ({MODEL_MEANS}) where probability is not null
"""

STREAM_VALIDATION_METRICS = f"""
select model, fold,
    count(*) filter (predicted = 1 and sentiment = 1) as true_pos,
    count(*) filter (predicted = 1 and sentiment = 0) as false_pos,
    count(*) filter (predicted = 0 and sentiment = 0) as true_neg,
    count(*) filter (predicted = 0 and sentiment = 1) as false_neg,
    avg((predicted = sentiment)::int) as accuracy
from ({OUT_OF_FOLD}) group by model, fold
"""

STREAM_TRAINING_HOURS = """
select run_id, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) as hour_start,
    count(*) as n_steps, max(step) as last_step,
    avg(loss::double) filter (isfinite(loss)) as mean_loss,
    avg(accuracy::double) filter (isfinite(accuracy)) as mean_accuracy,
    count(*) filter (not isfinite(loss)) as n_diverged
from (select distinct * from train_steps) group by all
"""
