"""Reusable DataFrame operators.

``ordering``  distributed scans in arrival or event order, gap sessions, ranks
``watermark`` watermarks, lateness classes and window firings
``windows``   sliding windows expanded inside time chunks
``words``     tokens, counts, running counts and changelogs
``lookups``   static and as-of dimension lookups; ``joins`` size-checked broadcasts
``layout``    partitioners and shard layouts; ``routing`` side outputs
``iterate``   feedback loops; ``udf`` extension points for caller code
"""
