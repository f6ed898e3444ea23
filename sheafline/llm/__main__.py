"""``python -m sheafline.llm``: run one corpus job from the command line, or list them all."""

from sheafline.cli import main
from sheafline.llm import jobs

JOBS = (
    jobs.deduplicated_lines,
    jobs.near_duplicates,
    jobs.benchmark_overlaps,
    jobs.secret_findings,
    jobs.document_languages,
    jobs.page_texts,
    jobs.nearest_embeddings,
    jobs.formatted_turns,
    jobs.personal_data_findings,
    jobs.packed_documents,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
