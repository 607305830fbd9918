"""DuckDB SQL equivalents of the prediction validation and evaluation jobs."""

from sentifold.plans.splits_sql import EVERY_FOLD, NUMBERED_REVIEWS

CURRENT_PREDICTIONS = """
select model, split, fold, review_id, probability::double as probability, written_at
from predictions
where model in ('recurrent', 'causal', 'masked') and split in ('val', 'test') and fold between 0 and 4
    and isfinite(probability) and probability between 0 and 1
qualify row_number() over (
    partition by model, split, fold, review_id order by written_at desc, probability desc
) = 1
"""

CHECK_PREDICTION_FILES = f"""
with files as (
    select * from (values ('recurrent'), ('causal'), ('masked')) m(model),
        (values ('val'), ('test')) s(split), {EVERY_FOLD}
), expected as (
    select files.*, review_id, true as wanted from files join ({NUMBERED_REVIEWS}) using (fold)
    where split = 'val'
    union all
    select files.*, review_id, true from files, test_reviews where split = 'test'
), compared as (
    select model, split, fold, wanted, probability
    from expected full join ({CURRENT_PREDICTIONS}) using (model, split, fold, review_id)
)
select model, split, fold, count(wanted) as n_expected, count(probability) filter (wanted) as n_found,
    count(wanted) filter (probability is null) as n_missing,
    count(probability) filter (wanted is null) as n_unexpected,
    n_missing = 0 and n_unexpected = 0 as complete
from files left join compared using (model, split, fold)
group by model, split, fold
"""

FOLD_LEAKAGE = f"""
select model, p.fold, review_id, r.fold as own_fold, probability
from ({CURRENT_PREDICTIONS}) p join ({NUMBERED_REVIEWS}) r using (review_id)
where split = 'val' and p.fold != r.fold
"""

OUT_OF_FOLD = f"""
select model, fold, review_id, pos, sentiment, probability, (probability > 0.5)::int as predicted
from ({CURRENT_PREDICTIONS}) join ({NUMBERED_REVIEWS}) using (review_id, fold)
where split = 'val'
"""

OOF_MATRIX = f"""
select review_id, pos, fold,
    max(probability) filter (model = 'recurrent') as p_recurrent,
    max(probability) filter (model = 'causal') as p_causal,
    max(probability) filter (model = 'masked') as p_masked,
    sentiment
from ({OUT_OF_FOLD}) group by review_id, pos, fold, sentiment having count(*) = 3
"""

OOF_MODEL_METRICS = f"""
select model, count(*) as n_reviews, count(*) filter (predicted = sentiment) as n_correct,
    n_correct / n_reviews as accuracy,
    avg(-ln(greatest(if(sentiment = 1, probability, 1 - probability), 1e-12))) as log_loss
from ({OUT_OF_FOLD}) group by model
"""

PER_CLASS_REPORT = f"""
with counts as (
    select model, class, count(*) filter (predicted = class and sentiment = class) as hits,
        count(*) filter (predicted = class) as n_said, count(*) filter (sentiment = class) as support
    from ({OUT_OF_FOLD}), (values (0), (1)) c(class) group by model, class
), classes as (
    select *, coalesce(hits / nullif(n_said, 0), 0) as p, coalesce(hits / nullif(support, 0), 0) as r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) as f
    from counts
)
select model, class::varchar as scope, p as precision_score, r as recall_score, f as f1_score, support
from classes
union all
select model, 'micro', sum(hits) / sum(n_said), sum(hits) / sum(support), sum(hits) / sum(support),
    sum(support)::bigint
from classes group by model
union all
select model, 'macro', avg(p), avg(r), avg(f), sum(support)::bigint from classes group by model
union all
select model, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support), sum(support)::bigint
from classes group by model
"""

CV_SUMMARY = f"""
with cells as (
    select model as cell_model, fold as cell_fold, count(*) as n, avg((predicted = sentiment)::int) as accuracy
    from ({OUT_OF_FOLD}) group by all
)
select coalesce(cell_model, 'all') as model, coalesce(cell_fold, -1) as fold, count(*)::int as n_cells,
    sum(n)::bigint as n_predictions, avg(accuracy) as mean_accuracy,
    min(accuracy) as min_accuracy, max(accuracy) as max_accuracy
from cells group by cube (cell_model, cell_fold) having count(*) > 0
"""

MODEL_PAIR_AGREEMENT = f"""
with scored as (select *, predicted = sentiment as hit from ({OUT_OF_FOLD}))
select a.model as model_a, b.model as model_b, count(*) as n_reviews,
    count(*) filter (a.hit and b.hit) as both_right, count(*) filter (a.hit and not b.hit) as only_a_right,
    count(*) filter (b.hit and not a.hit) as only_b_right, count(*) filter (not (a.hit or b.hit)) as both_wrong,
    avg((a.predicted = b.predicted)::int) as agreement,
    if(count(distinct a.probability) > 1 and count(distinct b.probability) > 1,
       corr(a.probability, b.probability), null) as correlation
from scored a join scored b on a.review_id = b.review_id and a.model < b.model
group by a.model, b.model
"""
