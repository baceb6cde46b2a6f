"""Replay historical data through a streaming job to bootstrap or test it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_values import INTERNAL_FILE_OPTIONS
from daybook.functions.times import epoch_micros
from daybook.session import new_scratch_folder
from daybook.streaming.sinks import StreamJob


def replay_as_stream(
    tables: Sequence[DataFrame],
    arrival_column: str,
    start_job: Callable[..., StreamJob],
    num_chunks: int = 2,
    file_format: str = "parquet",
) -> DataFrame:
    """Replay all rows of `tables` as file streams in arrival order and return the job's output table.

    `start_job` takes one stream per table. The input is split into `num_chunks` chunks of similar
    size and the job is restarted for each, so every run after the first resumes from the checkpoint.
    """
    spark = tables[0].sparkSession
    input_dirs = [new_scratch_folder(spark) for _ in tables]
    arrival_micros = epoch_micros(arrival_column)
    probabilities = [chunk_index / num_chunks for chunk_index in range(1, num_chunks)]
    boundaries = (
        tables[0]
        .select(arrival_micros.alias("arrival"))
        .approxQuantile("arrival", probabilities, 0.01)
    )
    assigned_chunk = sum(
        (F.when(arrival_micros > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
    options = INTERNAL_FILE_OPTIONS if file_format == "json" else {}
    for chunk_index in range(num_chunks):
        streams = []
        for df, input_dir in zip(tables, input_dirs):
            df.filter(assigned_chunk == chunk_index).write.format(file_format).mode(
                "append"
            ).save(input_dir)
            streams.append(
                spark.readStream.load(input_dir, file_format, df.schema, **options)
            )
        job = start_job(*streams)
        job.wait()
    return job.table.read()
