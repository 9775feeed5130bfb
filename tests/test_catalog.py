"""External tables over folders, and previews."""

import uuid

from vatio.operators.energy import preview


def test_preview_takes_any_rows(spark):
    assert preview(spark.range(30)).count() == 10 and preview(spark.range(3)).count() == 3
