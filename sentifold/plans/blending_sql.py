"""DuckDB reference queries for the averaging and voting jobs."""

from sentifold.plans.splits_sql import NUMBERED_TEST_REVIEWS
from sentifold.plans.validation_sql import CURRENT_PREDICTIONS, OOF_MATRIX

TEST_PREDICTIONS = f"""
select * from ({CURRENT_PREDICTIONS})
where split = 'test' and review_id in (select review_id from test_reviews)
"""

AVERAGE_TEST_FOLDS = f"""
select model, review_id, count(*)::int as n_folds, avg(probability) as probability, count(*) = 5 as complete
from ({TEST_PREDICTIONS}) group by model, review_id
"""

MAJORITY_VOTE = f"""
select fold, review_id, count(*)::int as n_votes, count_if(probability > 0.5)::int as n_positive,
    (n_positive > n_votes / 2)::int as category
from ({TEST_PREDICTIONS}) group by fold, review_id
"""

FOLD_MODE_VOTE = f"""
select review_id, count(v.category)::int as n_folds, coalesce(sum(v.category), 0)::int as positive_folds,
    (avg(v.category) > 0.5)::int as category, min(v.category) = max(v.category) as unanimous
from test_reviews left join ({MAJORITY_VOTE}) v using (review_id)
group by review_id
"""

MODEL_MEANS = f"""
select id, review_id, sum(n_folds)::int as n_predictions,
    max(probability) filter (model = 'masked') as masked,
    max(probability) filter (model = 'recurrent') as recurrent,
    max(probability) filter (model = 'causal') as causal
from ({NUMBERED_TEST_REVIEWS}) left join ({AVERAGE_TEST_FOLDS}) using (review_id)
group by id, review_id
"""

AVERAGE_SUBMISSION = f"""
select id, review_id, (masked + recurrent + causal) / 3 as probability, (probability > 0.5)::int as category
from ({MODEL_MEANS})
"""

WEIGHTED_SUBMISSION = f"""
select id, review_id, (2 * masked + 3 * recurrent + 2 * causal) / 7 as probability,
    (probability > 0.5)::int as category
from ({MODEL_MEANS})
"""

SEARCH_ENSEMBLE_WEIGHTS = f"""
with triples as (
    select r::int as w_recurrent, c::int as w_causal, m::int as w_masked
    from range(6) a(r), range(6) b(c), range(6) d(m) where gcd(gcd(r, c), m) = 1
), verdicts as (
    select triples.*, sentiment = (
        2 * (w_recurrent * p_recurrent + w_causal * p_causal + w_masked * p_masked)
        > w_recurrent + w_causal + w_masked
    )::int as hit
    from triples left join ({OOF_MATRIX}) on true
)
select *, (rank() over (order by n_correct desc))::int as place
from (
    select w_recurrent, w_causal, w_masked, count(*) filter (hit) as n_correct, avg(hit::int) as accuracy
    from verdicts group by all
)
"""
