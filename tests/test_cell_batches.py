"""Many pages are parsed without holding all their cells at once."""

import pyarrow as pa

from ledgerspark.functions import html_cells


def test_cells_of_many_pages_leave_in_small_batches():
    page = "<table>" + '<tr><td class="pl">a</td><td class="nump">1</td><td class="nump">2</td></tr>' * 50 + "</table>"
    n = 4 * html_cells.BATCH_CHARS // len(page)
    batch = pa.RecordBatch.from_pydict({"cik": ["1"] * n, "accession": ["a"] * n, "file_name": [str(i) for i in range(n)],
                                        "content": [page] * n})
    sizes = [len(cells) for cells in html_cells.cells_from_batches([batch])]
    assert sum(sizes) == n * 150 and max(sizes) < sum(sizes) / 3
    rows = list(html_cells.rows_from_batches([batch]))
    assert sum(map(len, rows)) == n and len(rows) == len(sizes)
