"""panelworks: Spark-native cleaning, validation and analytics for panel data.

A panel is a long table with one row per entity and period, such as yearly
energy use per country.  Every operator is a ``DataFrame -> DataFrame``
function that composes with ``DataFrame.transform``; entity, period and value
columns are parameters that default to ``country``, ``year`` and
``total_energy_twh``.
"""

__version__ = "0.1.0"

ENTITY = "country"
PERIOD = "year"
VALUE = "total_energy_twh"
FLAG = "data_quality_flag"
