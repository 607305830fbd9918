"""DuckDB reference query for Gaussian naive Bayes, the meta-learner with a closed-form solution."""

from sentifold.plans.splits_sql import EVERY_FOLD
from sentifold.plans.validation_sql import OOF_MATRIX

STACK_GAUSSIAN_BAYES = f"""
with matrix as ({OOF_MATRIX}), cells as (
    select review_id, fold, sentiment, unnest([1, 2, 3]) as feature,
        unnest([p_recurrent, p_causal, p_masked]) as x
    from matrix
), training as (
    select f.fold, sentiment as class, feature, x from cells join {EVERY_FOLD} f on f.fold != cells.fold
), floors as (
    select fold, 1e-9 * max(variance) as floor
    from (select fold, feature, var_pop(x) as variance from training group by all) group by fold
), normals as (
    select fold, class, feature, count(*) as n, avg(x) as mean, nullif(var_pop(x) + max(floor), 0) as variance
    from training join floors using (fold) group by fold, class, feature
), odds as (
    select review_id,
        sum((2 * class - 1) * (ln(n) / 3 - ln(variance) / 2 - (x - mean) ** 2 / (2 * variance))) as log_odds
    from cells join normals using (fold, feature) group by review_id having count(variance) = 6
)
select review_id, fold, sentiment, log_odds, coalesce(log_odds > 0, false)::int as category
from matrix left join odds using (review_id)
"""
