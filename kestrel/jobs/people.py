"""Employee payroll and directory jobs over the employees table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans import people as P
from kestrel.sources.tables import read_table


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.department_payroll(_employees(spark, data_dir))


def employees_in_department(spark: SparkSession, data_dir: str, department: str = "hr", salary: int | None = None) -> DataFrame:
    return P.employees_in_department(_employees(spark, data_dir), department, salary)


def employees_above_salary(spark: SparkSession, data_dir: str, above: int = 100_000, below: int | None = None) -> DataFrame:
    return P.employees_by_salary(_employees(spark, data_dir), above, below)


def payroll_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.payroll_report_lines(_employees(spark, data_dir))


DEPARTMENT_PAYROLL_SQL = """
SELECT department, COUNT(*) AS head_count, CAST(SUM(salary) AS BIGINT) AS total_salary,
  SUM(salary) / COUNT(salary) AS average_salary, CAST(TRUNC(SUM(salary) / COUNT(salary)) AS BIGINT) AS average_salary_truncated
FROM employees GROUP BY department
"""

EMPLOYEES_IN_DEPARTMENT_SQL = "SELECT id, name, department, salary FROM employees WHERE LOWER(department) = 'hr'"

EMPLOYEES_ABOVE_SALARY_SQL = "SELECT id, name, salary FROM employees WHERE salary > 100000"
