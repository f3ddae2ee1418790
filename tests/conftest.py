import contextlib
import os

import pytest

from pairloom.models.vocabulary import default_vocabulary
from pairloom.session import get_session
from pairloom.sources.folders import CHECKPOINT_DIR_KEY

# Local mode does not retry failed tasks by default.
MAX_TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Tests sum shuffle metrics across stages, and Spark retains only 1,000 stages by default.
        "spark.ui.retainedStages": "100000",
        # The tests run thousands of tiny jobs, so compilation dominates the run time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Seoul",
    }
    # Start in another directory so that, as on a cluster, the Python workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = get_session(f"local[*,{MAX_TASK_ATTEMPTS}]", spark_conf)
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables with a few thousand rows."""
    return os.path.join(os.path.abspath(os.environ["TEST_DATA_DIR"]), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the directory of sample tables one tenth the size of those in ``sample_dir``."""
    return os.path.join(os.path.abspath(os.environ["TEST_DATA_DIR"]), "sf0.001")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def vocabulary():
    return default_vocabulary()
