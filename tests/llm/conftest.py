from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

CORPUS_TABLES = ["documents", "labels", "pages", "embeddings", "conversations"]


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> Path:
    """Copy the corpus tables, injecting about 2% nulls into every column except the leading id."""
    output_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(0)
    for name in CORPUS_TABLES:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        indices = np.arange(table.num_rows)
        masked_columns = [
            column.take(pa.array(indices, mask=rng.random(len(indices)) < 0.02))
            for column in table.columns[1:]
        ]
        table = pa.table([table[0], *masked_columns], table.column_names)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir
