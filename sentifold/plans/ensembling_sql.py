"""DuckDB SQL equivalents of the prediction store jobs."""

from sentifold.plans.blending_sql import TEST_PREDICTIONS, WEIGHTED_SUBMISSION
from sentifold.plans.network_outputs_sql import LINK_NETWORK_OUTPUTS

REFRESH_SUBMISSION = f"""
with arrived as (
    select * from ({LINK_NETWORK_OUTPUTS})
    where status = 'linked' and split = 'test' and model in ('recurrent', 'causal', 'masked')
), stored as (
    select model, review_id, coalesce(arrived.probability, earlier.probability) as p, status is not null as is_new
    from arrived full join ({TEST_PREDICTIONS}) earlier using (model, fold, review_id)
), blended as (
    select review_id, count(*) filter (is_new) as n_new, count(*) filter (not is_new) as n_old,
        (2 * avg(p) filter (model = 'masked') + 3 * avg(p) filter (model = 'recurrent')
         + 2 * avg(p) filter (model = 'causal')) / 7 as p
    from stored group by review_id
)
select id, review_id, coalesce(n_new, 0)::int as n_new, coalesce(n_old, 0)::int as n_old, p as probability,
    (p > 0.5)::int as category, previous.category as previous_category,
    (p > 0.5)::int is distinct from previous.category as changed
from ({WEIGHTED_SUBMISSION}) previous left join blended using (review_id)
"""
