from pathlib import Path
from types import SimpleNamespace

import pytest
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import scratch_root
from tallyworks.storage.text_output import write_lines, write_tsv


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
