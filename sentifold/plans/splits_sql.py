"""DuckDB reference queries for the fold and batch jobs."""

NUMBERED_REVIEWS = """
select *, (pos // fold_size)::int as fold, pos % fold_size as fold_pos
from (
    select *, row_number() over (order by row_no) - 1 as pos, (count(*) over () + 4) // 5 as fold_size
    from train_reviews
)
"""

NUMBERED_TEST_REVIEWS = "select row_number() over (order by review_id) - 1 as id, review_id from test_reviews"

EVERY_FOLD = "(select range::int as fold from range(5))"

ASSIGN_FOLDS = f"select review_id, pos, fold, fold_pos from ({NUMBERED_REVIEWS})"

KFOLD_MEMBERSHIP = f"""
select f.fold, review_id, if(f.fold = r.fold, 'val', 'train') as split,
    row_number() over (partition by f.fold, f.fold = r.fold order by row_no) - 1 as split_pos, sentiment
from ({NUMBERED_REVIEWS}) r, {EVERY_FOLD} f
"""

FOLD_CLASS_BALANCE = f"""
with cells as (
    select * from {EVERY_FOLD}, (values ('train'), ('val')) s(split), (values (0), (1)) c(sentiment)
)
select fold, split, sentiment, count(review_id) as n_reviews,
    count(review_id) / nullif(sum(count(review_id)) over (partition by fold, split), 0) as share
from cells left join ({KFOLD_MEMBERSHIP}) using (fold, split, sentiment)
group by fold, split, sentiment
"""

TRAINING_PROBE_ROWS = f"""
select fold, review_id, split_pos as probe_pos, m.sentiment, text
from (select *, count_if(split = 'val') over (partition by fold) as n_val from ({KFOLD_MEMBERSHIP})) m
join train_reviews using (review_id)
where split = 'train' and split_pos < n_val
"""

SCORING_BATCHES = f"""
select split, fold, place // 64 as batch_no, list(review_id order by place) as review_ids,
    count(*)::int as n_reviews
from (
    select 'val' as split, fold, fold_pos as place, review_id from ({NUMBERED_REVIEWS})
    union all
    select 'test', -1, id, review_id from ({NUMBERED_TEST_REVIEWS})
)
group by all
"""
