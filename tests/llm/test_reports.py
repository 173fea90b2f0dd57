import re

import pytest

from tallywake.llm.jaccard_join import near_duplicate_report
from tallywake.llm.licenses import license_report
from tallywake.llm.line_dedup import line_dedup_report
from tests.support import assert_matches_sql, get_physical_plan


@pytest.mark.parametrize("job", [line_dedup_report, near_duplicate_report])
def test_matches_reference_sql(spark, data_root, job):
    assert_matches_sql(spark, job, data_root / "sf0.01")


def test_license_report_uses_single_scan_and_no_python_udfs(spark, data_root):
    plan = get_physical_plan(license_report(spark, str(data_root / "sf0.001")))
    assert plan.count("FileScan") == 1 and not re.search(
        "Python|Arrow|RDD|NestedLoop", plan
    )
