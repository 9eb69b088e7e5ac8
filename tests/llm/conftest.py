import re

import pytest

from tests.compare import get_physical_plan
from tests.costs import written_plans


@pytest.fixture
def assert_native():
    """Checks that no Python runs in a result, nor in any table written on the way to it."""

    def check(result):
        everything = "\n".join([*plans, get_physical_plan(result)])
        assert not re.findall(
            r"Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", everything
        )

    with written_plans() as plans:
        yield check
