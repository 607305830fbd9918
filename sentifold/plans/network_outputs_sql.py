"""DuckDB SQL equivalents of the jobs that process raw network outputs."""

from sentifold.plans.splits_sql import NUMBERED_REVIEWS, NUMBERED_TEST_REVIEWS

FLATTEN_LOGIT_BATCHES = """
with entries as (
    select model, split, fold, batch_id, unnest(logits) as entry, generate_subscripts(logits, 1) as place
    from logit_batches
)
select model, split, fold,
    row_number() over (partition by model, split, fold order by batch_id, place) - 1 as id, batch_id,
    len(entry) in (1, 2) and len([x for x in entry if isfinite(x)]) = len(entry) as usable,
    if(usable, entry, null) as logits
from entries where entry is not null
"""

SOFTMAX_SCORES = f"""
select model, split, fold, id,
    [1 / (1 + exp(gap)), 1 / (1 + exp(-gap))] as probabilities,
    [1 / (1 + exp(gap / 2)), 1 / (1 + exp(-gap / 2))] as softened,
    (gap > 0)::int as best_class
from (select *, logits[2]::double - logits[1]::double as gap from ({FLATTEN_LOGIT_BATCHES}))
where gap is not null
"""

EXPORT_PREDICTIONS = f"""
select model, split, fold, id, 1 / (1 + exp(-z)) as probability, (z > 0)::int as category
from (
    select *, case when len(logits) = 1 then logits[1]::double
                   when model = 'recurrent' then logits[2]::double - logits[1]::double
                   else logits[2]::double end as z
    from ({FLATTEN_LOGIT_BATCHES})
)
"""

LINK_NETWORK_OUTPUTS = f"""
with scores as ({EXPORT_PREDICTIONS}), placed as (
    select s.*, review_id from scores s left join ({NUMBERED_REVIEWS}) r on s.fold = r.fold and id = fold_pos
    where split = 'val'
    union all
    select s.*, if(split = 'test', review_id, null) from scores s left join ({NUMBERED_TEST_REVIEWS}) using (id)
    where split != 'val'
)
select model, split, fold, id, review_id, probability, category,
    case when split not in ('val', 'test') or fold not between 0 and 4 then 'unknown_file'
         when review_id is null then 'no_review' when probability is null then 'unusable' else 'linked' end as status
from placed
"""

LABELLED_OUTPUTS = f"""
select model, fold, batch_id, ((z > 0)::int = sentiment)::int as hit,
    (abs(z) - z * (2 * sentiment - 1)) / 2 + ln(1 + exp(-abs(z))) as loss
from (
    select e.*, sentiment, coalesce(logits[2]::double - logits[1]::double, logits[1]::double) as z
    from ({FLATTEN_LOGIT_BATCHES}) e left join ({NUMBERED_REVIEWS}) r on e.fold = r.fold and id = fold_pos
    where split = 'val'
)
"""

EVALUATE_NETWORK_OUTPUTS = f"""
select model, fold, count(hit) as n_scored, count(*) - count(hit) as n_skipped,
    avg(hit) as accuracy, avg(loss) as loss
from ({LABELLED_OUTPUTS}) group by model, fold
"""

BATCH_MEAN_METRICS = f"""
select model, fold, count(*) as n_batches, avg(accuracy) as batch_accuracy, avg(loss) as batch_loss,
    sum(accuracy * n) / sum(n) as row_accuracy, sum(loss * n) / sum(n) as row_loss
from (
    select model, fold, batch_id, count(*) as n, avg(hit) as accuracy, avg(loss) as loss
    from ({LABELLED_OUTPUTS}) where hit is not null group by all
)
group by model, fold
"""
