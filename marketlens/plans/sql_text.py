"""Reference SQL pieces (DuckDB dialect) for the jobs' own tests.

Each job that can be stated in plain SQL carries a ``*_SQL`` constant next
to its code; the tests run it in DuckDB over the raw tables, registered as
views under their names, and compare its rows with the Spark job. These
pieces are the field-reading rules of :mod:`marketlens.functions.parsing`
written once in SQL, so every reference query reads fields the same way.
"""

from __future__ import annotations

_DECIMAL_RE = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"
_WHOLE_RE = "'[+-]?[0-9]+'"
_US_CLOCK_RE = "'[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_ISO_CLOCK_RE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def decimal_sql(x: str, dtype: str = "DECIMAL(18,2)") -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), {_DECIMAL_RE}) THEN TRY_CAST(trim({x}) AS {dtype}) END)"


def money_sql(x: str) -> str:
    return decimal_sql(f"replace({x}, '$', '')")


def number_sql(x: str) -> str:
    return decimal_sql(x, "DOUBLE")


def whole_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), {_WHOLE_RE}) THEN TRY_CAST(trim({x}) AS INTEGER) END)"


def clock_sql(x: str) -> str:
    return (
        f"COALESCE(CASE WHEN regexp_full_match({x}, {_US_CLOCK_RE}) "
        f"THEN try_strptime({x}, '%m/%d/%Y %H:%M:%S') END, "
        f"CASE WHEN regexp_full_match({x}, {_ISO_CLOCK_RE}) "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
    )


def typed_sales_sql(name: str, table: str) -> str:
    """Sales records of ``table``, typed, as the common table expression ``name``."""
    return f"""{name} AS (
  SELECT transaction_id, customer_id, product_id, txn_time,
         split_part(txn_time, ' ', 1) AS day,
         {clock_sql('txn_time')} AS sold_at,
         {money_sql('total_amount')} AS amount,
         {whole_sql('total_quantity')} AS quantity
  FROM {table}
)"""


TYPED_PURCHASES = typed_sales_sql("typed_purchases", "purchases")

TYPED_REFUNDS = f"""typed_refunds AS (
  SELECT refund_id, original_transaction_id, {money_sql('refund_amount')} AS refund_amount
  FROM refunds
)"""

TYPED_EMPLOYEES = f"""typed_employees AS (
  SELECT emp_id, dept_id, salary, {number_sql('salary')} AS salary_value FROM employees
)"""

AREA_EMPLOYEES = f"""{TYPED_EMPLOYEES},
area_employees AS (
  SELECT lower(trim(d.area)) AS area, e.emp_id, e.salary, e.salary_value
  FROM typed_employees e JOIN departments d ON e.dept_id = d.dept_id
  WHERE d.area IS NOT NULL
)"""

STUDENT_MARKS = f"""typed_marks AS (
  SELECT admn_no, {number_sql('english')} AS english, {number_sql('hindi')} AS hindi,
         {number_sql('math')} AS math, {number_sql('computers')} AS computers
  FROM marks
), marks_totals AS (
  SELECT *, english + hindi + math + computers AS total_marks,
         (english + hindi + math + computers) / 4 AS percentage
  FROM typed_marks
), student_marks AS (
  SELECT s.admn_no, s.class, s.section,
         CASE WHEN s.class IS NOT NULL AND s.section IS NOT NULL
              THEN s.class || '-' || s.section END AS class_section,
         m.english, m.hindi, m.math, m.computers, m.total_marks, m.percentage
  FROM students s JOIN marks_totals m ON s.admn_no = m.admn_no
)"""

# Java-style whitespace split of a visit line: trailing whitespace adds no
# field, leading whitespace gives an empty first field, and a line of
# whitespace alone has no field.
VISITS = """visit_parts AS (
  SELECT CASE WHEN line = '' OR regexp_matches(line, '\\S') THEN string_split_regex(regexp_replace(line, '\\s+$', ''), '\\s+') END
         AS parts FROM traffic_log
), visits AS (
  SELECT parts[1] AS cust_id, parts[2] AS url, parts[3] AS date FROM visit_parts
)"""

HOST = "CASE WHEN url LIKE '%://%' THEN lower(regexp_extract(url, '://([^/?#]*)', 1)) END"
