from hashlib import sha256

from voltframe.llm.storage import Workspace
from voltframe.llm.web_archives import archived_pages, read_records, transactions, write_archives

PAGE = "<p>é \r\n\r\n WARC/1.1\r\nContent-Length: 3\r\n\r\n</p>" * 5
ROWS = [(3, "https://a.example/x?y=1", PAGE), (1, "https://b.example", PAGE), (9, None, PAGE), (4, "u\r\nX: y", "short"), (5, "u", "short"),
        (6, "", None), (7, "z", ""), (8, "https://c.example/", "\n" + "x" * 200_000), (2, "q", PAGE + " ")]
SCHEMA = "page_id long, url string, html string"


def test_round_trip_of_payloads(spark, scratch):
    write_archives(spark.createDataFrame(ROWS, SCHEMA).repartition(2), f"{scratch}/archives", Workspace(spark, "test"))
    got = transactions(read_records(spark, f"{scratch}/archives")).collect()
    pages = {int(r.metadata.fields["page-id"]): r for r in got}
    assert len(got) == len(ROWS) and all(r.request for r in got)
    for page, url, html in ROWS:
        response = pages[page].response
        assert response.payload is None if page in (3, 9) else bytes(response.payload).decode() == (html or "")
        assert page == 4 or response.target_uri == url


def test_description_of_every_page(spark):
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(spark.createDataFrame(ROWS + [(5, "u", "short")], SCHEMA)).collect()}
    want = {}
    for page, _, html in ROWS:
        data = (html or "").encode()
        first = min(p for p, _, h in ROWS if (h or "").encode() == data)
        again = len(data) >= 100 and first != page
        want[page] = (len(data), sha256(data).hexdigest(), "revisit" if again else "response", first if again else None)
    assert got == want


def test_empty_table(spark):
    assert archived_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_ids_keep_every_payload(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE + "2"), (1, "u", PAGE), (2, "v", PAGE + "2"), (None, "w", "a"), (None, "w", "b"), (None, "w", None)]
    got = archived_pages(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {(i, sha256((h or "").encode()).hexdigest(), "revisit" if i == 2 else "response", 1 if i == 2 else None) for i, _, h in rows}
    assert len(got) == len(want) and {(r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
