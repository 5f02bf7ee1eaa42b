"""pitwall: a Spark-native batch analytics engine for motor-racing data.

Weekly raw drops (circuits, races, constructors, drivers, results, pit stops,
lap times, qualifying) are loaded into a processed layer with keyed upserts
and partition overwrites, then turned into race results, season standings,
an era-neutral score table and all-time dominance reports.  Everything is
expressed with the DataFrame and Spark SQL APIs so that Catalyst plans the
work and it scales from a laptop to a large cluster.
"""

__version__ = "0.1.0"
