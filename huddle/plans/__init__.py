"""Named jobs over a folder of feed tables; each takes (spark, folder) and returns a DataFrame.

Beside each job sits, where one exists, a SQL statement that states the same
result over the tables registered as views under their own names; the tests
run it in DuckDB and compare.
"""
