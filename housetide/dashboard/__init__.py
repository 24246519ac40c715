"""Dashboard views. The ``report`` parameter always refers to the weekly price report.

All means are unweighted averages of report rows. A metro is keyed by state name and region name.
"""
