"""Stage-level checkpointing for long-running pipelines."""

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from loanloom.sources import folders

log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession, checkpoint_dir: str, stages: Mapping[str, Callable[[], object]]
) -> None:
    """Run the stages in order, skipping those with a completion marker in `checkpoint_dir`.

    An interrupted stage reruns from the start, so each stage must overwrite its output.
    """
    for name, stage in stages.items():
        marker_path = f"{checkpoint_dir}/{name}.finished"
        if folders.exists(spark, marker_path):
            log.info(
                "stage %s was finished at %s",
                name,
                folders.read_text_file(spark, marker_path),
            )
            continue
        log.info("stage %s starts", name)
        stage()
        folders.write_note(
            spark, marker_path, datetime.now(UTC).isoformat(timespec="seconds")
        )
