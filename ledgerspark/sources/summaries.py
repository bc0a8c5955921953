"""Report listings of landed filing summaries."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "HtmlFileName STRING, XmlFileName STRING, LongName STRING, ShortName STRING"

# Comments and character data are matched too, so that what looks like a report in them is passed over.
REPORT_ELEMENT = (r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|"
                  r"""<Report(?:\s(?:"[^"]*"|'[^']*'|[^>"'])*?)?(?:/>|>.*?</Report\s*>)""")


def report_index(filing_summaries: DataFrame, naming: str | None = None) -> DataFrame:
    """Every Report at any depth of each filing summary, in document order (report_pos from 0).

    Repeated summaries of one filing count once. title is the lower-cased
    ShortName with surrounding white space kept; file_name is HtmlFileName
    when present (even empty), else XmlFileName, else ''. With ``naming`` only
    reports that may have this text in a name are parsed and listed.
    """
    summaries = filing_summaries.dropDuplicates(["cik", "accession"])
    found = F.regexp_extract_all("summary_xml", F.lit(REPORT_ELEMENT), F.lit(0))
    elements = summaries.select(
        "cik", "accession",
        F.posexplode(F.filter(found, lambda part: part.startswith("<Report"))).alias("report_pos", "element"),
    )
    if naming:
        # Entities, comments and character data can spell the text in another way.
        spelled = [F.col("element").contains(text) for text in (naming, "&", "<!", "<?")]
        elements = elements.filter(reduce(or_, spelled))
    # Exploded, so that later filters on the names read the parsed report instead of parsing it again.
    reports = elements.select("cik", "accession", "report_pos", F.explode(F.array(
        F.from_xml("element", REPORT_SCHEMA, {"ignoreSurroundingSpaces": "false"}))).alias("r"))
    return reports.select(
        "cik", "accession",
        F.col("report_pos").cast("int").alias("report_pos"),
        F.lower("r.ShortName").alias("title"),
        F.col("r.LongName").alias("long_name"),
        F.coalesce("r.HtmlFileName", "r.XmlFileName", F.lit("")).alias("file_name"),
    )
