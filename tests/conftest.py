import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward, rows
from tests.support import get_data_dir, get_physical_plan, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def sample_folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return rows.write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return rows.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write in a test, in order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
