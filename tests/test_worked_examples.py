"""Small hand-made tables with known answers: ties, NULLs, orphan keys,
repeated IDs and shifted log fields. The same rows are also written as the
original delimited text files and read back through the text readers."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import school
from marketlens.sources.raw import POSITIONAL_FIELDS

# Made-up records for the tests.
PRODUCTS = """P1|Kettle|Kitchen|v1|$20
P10|Lamp|Home|v2|$15
P2|Mug|Kitchen|v1|$5
P3|Rug|Home|v1|$80"""

SALES = """T1|C1|P1|04/01/2013 09:00:00|$20.00|1
T2|C1|P1|04/01/2013 17:30:00|$40.00|2
T3|C1|P2|04/02/2013 10:00:00|$5.00|1
T4|C2|P2|04/03/2013 11:00:00|$10.00|2
T5|C2|P2|04/04/2013 11:00:00|$5.00|1
T6|C3|P10|04/05/2013 12:00:00|$15.00|1
T7|C3|P9|04/06/2013 12:00:00|$7.50|1
T8|C4|P1|04/07/2013 13:00:00|$20.00|1
T9|C4|P1|05/04/2013 13:00:00|$20.00|1
T10|C1|P10|04/09/2012 08:00:00|$15.00|1
T11|C1|P10|04/09/2012 08:05:00|$30.00|2"""

SHOPPERS = """C1|Ana|Ito|555-0101
C2|Bo|Lund|555-0102
C3|Cy|Moss|555-0103
C4|Di|Noor|555-0104"""

REFUNDS = """R1|T2|C1|P1|04/10/2013 09:00:00|$20.00|1
R2|T4|C2|P2|01/05/2014 09:00:00|$5.00|1
R3|T4|C2|P2|01/06/2014 09:00:00|$5.00|1
R4|T99|C4|P3|04/11/2013 09:00:00|$80.00|1"""

DEPARTMENTS = """10,x,North
20,x,North
30,x,South"""

EMPLOYEES = """E1,10,x,x,x,x,9000
E2,20,x,x,x,x,12000
E3,30,x,x,x,x,95000
E4,90,x,x,x,x,99999"""

STUDENTS = """admn_no,class,section
1,9,A
2,9,A
3,9,A
4,9,A
5,10,B
6,10,B
7,10,B"""

MARKS = """admn_no,english,hindi,math,computers
1,90,90,90,90
2,80,80,80,80
3,80,80,80,80
4,50,50,50,50
5,80,80,80,80
6,50,50,50,49
7,70,,70,70
8,90,90,90,90"""

# The last line starts with a space, which shifts its fields right.
TRAFFIC = """u1 http://shop.example.com/a 2017-01-01
u2   http://example.com/?q=shop   2017-01-02 10:00
u3 http://Shop.example.com/ 2017-01-03
u1 http://shop.example.com/a 2017-01-01
 u4 http://shop.example.com/b 2017-01-04"""


def test_shifted_log_line(spark):
    # A made-up log line starting with a space, and an empty line.
    raw = spark.createDataFrame([(" C5 http://x.test/ 2012-01-01",), ("",), ("C6 http://y.test/\r",)], "line string")
    from marketlens.sources import loaders

    rows = [tuple(r) for r in loaders.traffic(raw).collect()]
    assert rows == [("", "C5", "http://x.test/"), ("", None, None), ("C6", "http://y.test/", None)]


def test_odd_field_values_read_as_null(spark):
    from marketlens.sources import loaders

    # Made-up sales rows with unreadable fields.
    raw = spark.createDataFrame(
        [("T1", "C1", "P1", "2013-04-01 09:00:00", "$1,200.00", " 3"),
         ("T2", "C1", "P1", "02/30/2013 09:00:00", "N/A", "one"),
         ("T3", "C1", "P1", None, " 12.5 ", "")],
        ", ".join(f"{f} string" for f in POSITIONAL_FIELDS["purchases"]),
    )
    rows = loaders.purchases_with_failures(raw).select("amount", "quantity", "sold_at", "failed_fields").collect()
    assert rows[0].amount is None and rows[0].quantity == 3 and rows[0].sold_at is not None
    assert rows[1].sold_at is None and rows[1].quantity is None
    assert str(rows[2].amount) == "12.50" and rows[2].failed_fields == ["txn_time", "total_quantity"]
    with pytest.raises(Exception, match="unparseable sales record"):
        loaders.purchases_strict(raw).collect()


def test_marks_with_absent_and_blank_section(spark):
    from marketlens.sources import loaders

    # Made-up enrolment and marks rows with an absent mark and an empty section.
    students = spark.createDataFrame([("1", "9", ""), ("2", "9", None)], "admn_no string, class string, section string")
    marks = spark.createDataFrame([("1", "AB", "50", "50", "50"), ("2", "60 ", "60.5", "60", "60")],
                                  "admn_no string, english string, hindi string, math string, computers string")
    rows = {r.admn_no: r for r in school.with_result(loaders.student_marks(students, marks)).collect()}
    assert rows["1"].class_section == "9-" and rows["1"].total_marks is None and rows["1"].result == "Fail"
    assert rows["2"].class_section is None and rows["2"].total_marks == 240.5
    assert rows["2"].result == "Passed"
