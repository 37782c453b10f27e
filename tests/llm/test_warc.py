import base64
import hashlib

import pytest

from loanscope.llm.storage import shared_folder
from loanscope.llm.warc import read_archives, write_archives

PAGES = [
    (5, "http://a/é x\r\n", "<p>é</p>"),
    (1, None, "same"),
    (9, "u", "same"),
    (3, "u", "same"),
    (2, "u", None),
    (4, "u", ""),
    (7, "u", "line\r\n\r\nline " * 9000),
]


@pytest.mark.parametrize(("least", "roll"), [(0, 1), (1, 1 << 30)])
def test_archives_hold_every_page(spark, least, roll):
    folder = shared_folder(spark, "archive-test")
    manifest = write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), folder, least, roll)
    assert sum(f["records"] for f in manifest["files"]) == len(PAGES)
    expected = {}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored = max(p for p, _, h in PAGES if (h or "") == (html or "")) if len(payload) >= least else page
        kind = ("response", None) if stored == page else ("revisit", stored)
        expected[page] = (len(payload), digest, *kind)
    assert {r[0]: tuple(r[1:]) for r in read_archives(spark, folder).collect()} == expected


def test_no_pages(spark):
    folder = shared_folder(spark, "archive-test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0
