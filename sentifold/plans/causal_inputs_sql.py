"""DuckDB reference queries for the jobs that read tokenizer files."""

from sentifold.plans.corpora_sql import WHITE_SPACE

READ_BPE_VOCABULARY = """
select code, symbol, false as added from bpe_vocab
union all select count(*), '_start_', true from bpe_vocab
union all select count(*) + 1, '_classify_', true from bpe_vocab
"""

READ_MERGE_RULES = f"""
select parts[1] as left_symbol, parts[2] as right_symbol, (max(place) - 2)::int as merge_rank
from (
    select regexp_extract_all(line, '[^{WHITE_SPACE}]+') as parts,
        row_number() over (order by line_no) as place, count(*) over () as n_lines
    from bpe_merges
)
where place not in (1, n_lines) and len(parts) = 2
group by all
"""
