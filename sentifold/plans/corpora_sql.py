"""DuckDB reference queries for the corpus jobs that do not use random sampling."""

WHITE_SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"

READ_LM_CORPUS = f"""
with trimmed as (
    select file_name, line_no,
        regexp_replace(line, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g') as sentence
    from corpus_lines
), marked as (
    select *, lag(sentence, 1, '') over in_file = '' as opens,
        lead(sentence, 1, '') over in_file != '' as starts_sample
    from trimmed window in_file as (partition by file_name order by line_no)
), documents as (
    select *, (count_if(opens) over (partition by file_name order by line_no) - 1)::bigint as doc_no
    from marked where sentence != ''
)
select file_name, line_no, doc_no,
    row_number() over (partition by file_name, doc_no order by line_no) - 1 as sentence_no,
    sentence, starts_sample
from documents
"""

LM_CORPUS_STATS = f"""
select file_name, count(*) as n_lines, count(sentence) as n_sentences, count(distinct doc_no) as n_documents,
    count(*) filter (starts_sample) as n_samples, coalesce(max(sentence_no) + 1, 0) as longest_document
from corpus_lines left join ({READ_LM_CORPUS}) using (file_name, line_no)
group by file_name
"""

SENTENCE_PAIRS = f"""
select file_name, line_no, doc_no, lead(line_no) over in_document as second_line_no,
    sentence as sentence_a, lead(sentence) over in_document as sentence_b
from ({READ_LM_CORPUS})
window in_document as (partition by file_name, doc_no order by line_no)
qualify second_line_no is not null
"""
