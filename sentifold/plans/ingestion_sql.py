"""DuckDB SQL equivalents of the ingestion jobs."""

SCAN_REVIEW_FILES = r"""
with judged as (
    select *, case
        when not regexp_full_match(file_path, '(train/pos|train/neg|test)/[^/]*\.txt') then 'ignored'
        when not regexp_full_match(file_path, 'train/(pos|neg)/\d{1,18}_\d{1,18}\.txt|test/\d{1,18}\.txt')
            then 'bad_name'
        when body is null then 'unreadable'
        else 'ok' end as status
    from review_files
), reviews as (
    select file_path,
        split_part(file_path, '/', 1) as split,
        case split_part(file_path, '/', 2) when 'pos' then 1 when 'neg' then 0 end as sentiment,
        try_cast(regexp_extract_all(file_path, '\d+') as bigint[]) as numbers,
        replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10)) as text
    from judged where status = 'ok'
)
select file_path, status, split, numbers[1] + 12500 * coalesce(sentiment, 0) as review_id,
    sentiment, numbers[2] as score, text
from judged left join reviews using (file_path)
"""

DUPLICATE_REVIEW_IDS = f"""
select split, review_id, count(*) as n_files, list(file_path order by file_path) as file_paths,
    count(*) > count(distinct coalesce(sentiment, -1)) as same_folder,
    count(distinct sentiment) = 2 as across_classes
from ({SCAN_REVIEW_FILES}) where status = 'ok'
group by split, review_id having count(*) > 1
"""

SOFT_RATING_LABELS = f"""
select file_path, score / 2 as rating,
    [case level when floor(rating) then level + 1 - rating
                when floor(rating) + 1 then rating - floor(rating)
                else 0 end::float for level in range(6)] as weights
from ({SCAN_REVIEW_FILES}) where split = 'train'
"""

DEDUPLICATED_FILES = f"""
select split, review_id, sentiment, text, file_path
from (
    select * from ({SCAN_REVIEW_FILES}) where status = 'ok'
    qualify count(*) over (partition by split, review_id, sentiment) = 1
)
qualify row_number() over (partition by split, review_id order by sentiment) = 1
"""
