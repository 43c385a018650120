"""limnos: Spark jobs for regional water-monitoring data.

The library turns raw deliveries (lab results, groundwater levels, bathing-water
sheets, biological indices, green-algae strandings, electrofishing surveys) into
warehouse facts and published indicator series.  Every operator is a function from
DataFrame to DataFrame (or Column to Column) so that whole jobs stay one Catalyst
plan; the ``plans`` package composes them into the jobs a data team runs.
"""

__version__ = "0.1.0"
