"""DuckDB reference queries for the training run jobs."""

READ_RUN_LOGS = """
with objects as (
    select distinct run_id, line_no, regexp_matches(line, '"n_updates": *-?[0-9]{19,} *[,}]') as is_huge,
        if(json_type(try_cast(line as json)) = 'OBJECT', try_cast(line as json), null) as record
    from run_logs
), numbers as (
    select *,
        [if(json_type(value) in ('BIGINT', 'UBIGINT'), try_cast(value as bigint), null)
         for value in json_extract(record, ['fold_id', 'n_batch', 'n_epochs', 'n_updates'])] as whole,
        [if(json_type(value) in ('BIGINT', 'UBIGINT', 'DOUBLE') and isfinite(try_cast(value as double)),
            try_cast(value as double), null)
         for value in json_extract(record, ['lr', 'lm_coef', 'tr_cost', 'va_cost', 'tr_acc', 'va_acc', 'time'])
        ] as finite
    from objects
)
select run_id, line_no,
    case when record is null then 'corrupt' when line_no = 0 then 'header'
         when whole[4] is not null or is_huge then 'evaluation' else 'corrupt' end as kind,
    if(kind = 'header', try_cast(whole[1] as int), null) as fold_id,
    if(kind = 'header', try_cast(whole[2] as int), null) as n_batch,
    if(kind = 'header', finite[1], null) as lr,
    if(kind = 'header', finite[2], null) as lm_coef,
    if(kind = 'evaluation', try_cast(whole[3] as int), null) as n_epochs,
    if(kind = 'evaluation', whole[4], null) as n_updates,
    if(kind = 'evaluation', finite[3], null) as tr_cost,
    if(kind = 'evaluation', finite[4], null) as va_cost,
    if(kind = 'evaluation', finite[5], null) as tr_acc,
    if(kind = 'evaluation', finite[6], null) as va_acc,
    if(kind != 'corrupt', finite[7], null) as unix_time
from numbers
"""

BEST_CHECKPOINTS = f"""
select run_id, count(*) as n_evaluations,
    max(va_acc) filter (va_acc > 0) as best_acc,
    first(n_updates order by va_acc desc, line_no) filter (va_acc > 0) as best_acc_updates,
    min(va_cost) as best_cost,
    first(n_updates order by va_cost, line_no) filter (va_cost is not null) as best_cost_updates
from ({READ_RUN_LOGS}) where kind = 'evaluation' group by run_id
"""

CHOOSE_FOLD_CHECKPOINTS = f"""
select fold_id, count(*) over (partition by fold_id) as n_runs, run_id, best_acc_updates, best_acc
from ({BEST_CHECKPOINTS}) join ({READ_RUN_LOGS}) using (run_id)
where fold_id is not null and best_acc is not null
qualify row_number() over (partition by fold_id order by best_acc desc, run_id) = 1
"""

CHECKPOINT_SAVES = f"""
with history as (
    select *, max(va_acc) filter (va_acc > 0) over earlier as top_acc, min(va_cost) over earlier as low_cost
    from ({READ_RUN_LOGS}) where kind = 'evaluation'
    window earlier as (partition by run_id order by line_no rows between unbounded preceding and 1 preceding)
)
select run_id, line_no, 'accuracy' as measure, n_updates, va_acc as new_best, top_acc as previous_best
from history where va_acc > coalesce(top_acc, 0)
union all
select run_id, line_no, 'loss', n_updates, va_cost, low_cost
from history where va_cost < coalesce(low_cost, 'infinity'::double)
"""

COMPARE_RUN_SETTINGS = f"""
with runs as (
    select *, count(*) over (partition by lr, n_batch, lm_coef, fold_id) as runs_in_fold
    from ({READ_RUN_LOGS}) join ({BEST_CHECKPOINTS}) using (run_id)
    where lr + n_batch + lm_coef + fold_id + best_acc is not null
)
select lr, n_batch, lm_coef, count(*) as n_runs, count(distinct fold_id)::int as n_folds,
    sum(best_acc / runs_in_fold) / count(distinct fold_id) as cv_acc,
    max(best_acc) as top_acc, first(run_id order by best_acc desc, run_id) as top_run_id
from runs group by lr, n_batch, lm_coef
"""

RUNNING_TRAIN_METRICS = """
select run_id, step, epoch,
    avg(loss::double) filter (isfinite(loss)) over so_far as running_loss,
    avg(accuracy::double) filter (isfinite(accuracy)) over so_far as running_accuracy,
    step > 1 and step % greatest(1, epoch_steps // 5) = 0 as reported
from (select distinct * from train_steps)
window so_far as (partition by run_id, epoch order by step)
"""

MASKED_SEQUENCE_LOSS = """
select run_id, step, slot, len(targets)::int as n_targets,
    list_avg(if(len([x for x in targets if isfinite(x)]) = len(targets), targets, null)) as lm_loss
from (
    select distinct run_id, step, slot,
        [token_losses[i]::double for i in range(1, len(token_mask)) if token_mask[i + 1] = 1] as targets
    from train_outputs
)
"""

LABELLED_EXAMPLES = """
select distinct run_id, step, slot, sentiment,
    class_logits[sentiment + 1]::double as own, class_logits[2 - sentiment]::double as other
from train_outputs
where sentiment in (0, 1) and len(class_logits) = 2
    and isfinite(class_logits[1]) and isfinite(class_logits[2])
"""

COMBINED_STEP_LOSS = f"""
select *, class_loss + 0.5 * lm_loss as total_loss
from (
    select run_id, step, count(*)::int as n_examples, count(own)::int as n_labeled,
        coalesce(sum(greatest(own, other) - own + ln(1 + exp(-abs(own - other)))), 0) as class_loss,
        coalesce(sum(lm_loss), 0) as lm_loss
    from ({MASKED_SEQUENCE_LOSS}) left join ({LABELLED_EXAMPLES}) using (run_id, step, slot)
    group by run_id, step
)
"""

RUN_FBETA = f"""
with examples as (
    select run_id, (1 / (1 + exp(-own)) > 0.2)::int as hit,
        hit / (hit + (1 / (1 + exp(-other)) > 0.2)::int + 1e-9) as p, hit / (1 + 1e-9) as r
    from ({LABELLED_EXAMPLES})
)
select run_id, count(hit) as n_examples, avg(5 * p * r / (4 * p + r + 1e-9)) as fbeta
from (select distinct run_id from train_outputs) left join examples using (run_id)
group by run_id
"""

RUN_ACCURACY = f"""
with examples as (
    select run_id, if(sentiment = 1, own > other, own >= other) as argmax_right,
        if(sentiment = 1, own > 0, other <= 0) as threshold_right
    from ({LABELLED_EXAMPLES})
)
select run_id, count(argmax_right) as n_examples, avg(argmax_right::int) as argmax_accuracy,
    avg(threshold_right::int) as threshold_accuracy,
    count(*) filter (argmax_right != threshold_right) as n_disagreements
from (select distinct run_id from train_outputs) left join examples using (run_id)
group by run_id
"""
