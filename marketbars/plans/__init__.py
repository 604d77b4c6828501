"""Every job and question as a function of a session and a folder of input tables.

A plan wires the inputs in `data_dir` to the library and returns one DataFrame. Plans never write to
`data_dir`: one that stores something does so in a trial warehouse of its own and returns what it
reads back. Each `*_sql` module restates its neighbour's results in DuckDB SQL for the tests.
"""
