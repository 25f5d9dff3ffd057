"""dwellgrid: space-time hot spot analysis of moving objects on Apache Spark.

Positions are binned into a longitude x latitude x time grid, each cell is
valued by the time objects spend in it, and cells are scored against their
distance-weighted neighbourhoods with the Getis-Ord Gi* statistic. Entry
points: ``dwellgrid.plans.hotspots`` (whole analyses), ``dwellgrid.jobs`` (one
function per analysis over a table folder), ``dwellgrid.streaming`` and
``python -m dwellgrid``.
"""

__version__ = "0.1.0"
