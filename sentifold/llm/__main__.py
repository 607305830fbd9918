"""Command-line interface for the corpus jobs: ``python -m sentifold.llm <job> <data_dir> [options]``."""

from sentifold.cli import main
from sentifold.llm import jobs

JOBS = (
    jobs.filter_urls,
    jobs.identify_languages,
    jobs.judge_quality,
    jobs.score_documents,
    jobs.remove_boilerplate,
    jobs.find_near_duplicates,
    jobs.search_embeddings,
    jobs.mix_sources,
    jobs.pack_documents,
    jobs.shard_documents,
    jobs.balance_shards,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
