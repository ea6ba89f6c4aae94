"""ledgerstack: a Spark warehouse for a bank's daily transaction data.

Sources (CSV and workbook transaction files, database extracts) are landed as
typed bronze tables, consolidated into silver, and published as a key-checked
gold star schema, with data-quality findings and reports on top. Everything runs
as DataFrame and Spark SQL work.
"""

__version__ = "0.1.0"
