"""Reports composed from the sources, operators and sinks.

Each report function takes line DataFrames (``line_id, line``) and returns DataFrames;
``save_*`` functions write a report in its text layout.
"""
