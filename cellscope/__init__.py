"""cellscope: analytics over large collections of spreadsheet formula cells, on Spark.

The input is a fact table with one row per formula cell (workbook, sheet, address, the
formula in A1 and R1C1 notation, the error value it shows) and mapping tables from
workbooks to business process and purpose. The library profiles the corpus, measures
errors, duplication, complexity, volatility, references and function use per
worksheet, workbook, process and segment, and ranks segments by risk.

Every analysis is a function from DataFrames to a DataFrame built from built-in Spark
expressions; ``cellscope.jobs`` wraps each one as a job that reads its tables from a
folder.
"""

__version__ = "0.1.0"
