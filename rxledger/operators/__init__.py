"""DataFrame-to-DataFrame reports and checks over cleaned purchase lines.

Every operator takes the cleaned lines (``rxledger.sources.clean_lines``) first,
runs no action and returns a lazy DataFrame, so Catalyst sees the whole plan.
"""
