"""logweave: log analytics on Spark DataFrames.

Raw access-log lines and traffic-counter files become typed tables through
layout templates ("%>a %ui [%tl] ...") or delimited field lists, then are
totalled, joined, enriched and written back out as reports or log lines.
Every operator is a plain DataFrame -> DataFrame function built from Spark's
built-in expressions, so Catalyst prunes, pushes down and code-generates the
whole pipeline.
"""

__version__ = "0.1.0"
