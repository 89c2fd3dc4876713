"""Turn raw documents into packed training sequences. See `orderflow.llm.pipeline` for details of each stage."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.cli import main
from orderflow.llm.pipeline import (
    cut_repeats,
    drop_contaminated,
    drop_duplicates,
    drop_toxic,
    pack,
    run_stages,
)

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as input to the next."""
    return run_stages(spark, sf_dir, STAGES)


if __name__ == "__main__":
    main(jobs={"run": run})
