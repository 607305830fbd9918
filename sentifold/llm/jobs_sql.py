"""DuckDB reference queries for the model-independent job outputs, run against views named after the input tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWERCASE_TEXTS_SQL = (
    f"(select doc_id, {_LOWERCASE_TEMPLATE.format('text')} as text from documents)"
)
_LOWERCASE_WORDS_SQL = (
    f"(select doc_id, {_WORDS_SQL} as words from {_LOWERCASE_TEXTS_SQL})"
)

URL_RULE_MATCHES = f"""
with rules(rule_host, rule_path) as (
    values ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), urls as (
    select page_id,
           {_LOWERCASE_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} as host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) as rule
from urls left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
group by all
"""

NEAR_DUPLICATE_GROUPS = f"""
with recursive words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from {_LOWERCASE_WORDS_SQL}
), phrases as (
    select doc_id, place,
           list(word) over (partition by doc_id order by place rows between current row and 3 following) as phrase
    from words
), sets as (
    select doc_id,
           coalesce(list(distinct array_to_string(phrase, ' ')) filter (len(phrase) = 4 or place = 1), []) as shingles
    from documents left join phrases using (doc_id) group by doc_id
), postings as (
    select doc_id, len(shingles) as n, unnest(shingles) as shingle from sets
), links as (
    select a.doc_id, b.doc_id as other_id from postings a join postings b using (shingle)
    group by a.doc_id, b.doc_id, a.n, b.n having 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reachable as (
    select doc_id, doc_id as other_id from sets
    union
    select reachable.doc_id, links.other_id from reachable join links on reachable.other_id = links.doc_id
)
select doc_id, len(shingles) as n_shingles, min(other_id) as component_id, min(other_id) = doc_id as kept
from sets join reachable using (doc_id) group by doc_id, n_shingles
"""

QUALITY_COUNTS = rf"""
with split as (
    select doc_id, coalesce(text, '') as text, {_WORDS_SQL} as words,
           [line for line in string_split(coalesce(text, ''), chr(10))
            if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from documents
), phrases as (
    select doc_id, place,
           list(word) over (partition by doc_id order by place rows between current row and 4 following) as phrase
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split)
), windows as (
    select doc_id, place from phrases qualify count(*) over (partition by doc_id, phrase) > 1
), repeats as (
    select doc_id, count(distinct place + step) as n from windows, range(5) as steps(step) group by doc_id
)
select doc_id, len(words) as n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols, len(lines) - len(list_distinct(lines)) as n_dup_lines,
       coalesce(n, 0) as n_repeat_words, n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed
from split left join repeats using (doc_id)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
with lines as (
    select doc_id, source, line, line_no,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') as trimmed
    from documents, unnest(string_split(text, chr(10))) with ordinality as split(line, line_no)
), judged as (
    select *, trimmed != '' and count(distinct [source]) over (partition by trimmed) >= 10 as is_boilerplate from lines
)
select doc_id,
       if(text is null, null,
          coalesce(string_agg(line, chr(10) order by line_no) filter (not is_boilerplate), '')) as text,
       count(line) as n_lines, count(line) filter (is_boilerplate) as n_removed
from documents left join judged using (doc_id) group by doc_id, documents.text
"""
