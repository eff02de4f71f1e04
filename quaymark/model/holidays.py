"""Built-in holiday rules for warehouses whose lookup table defines none."""

from __future__ import annotations

from typing import NamedTuple

MONDAY, THURSDAY = 1, 4
LAST = -1


class Holiday(NamedTuple):
    """An annual holiday on either a fixed ``day`` or the ``nth`` occurrence of ``weekday`` in its month."""

    name: str
    month: int
    day: int | None = None
    weekday: int | None = None
    nth: int | None = None


# Public holidays by country, in calendar order. Holidays that depend on the date of Easter aren't included.
NATIONAL_HOLIDAYS = {
    "US": (
        Holiday("New Year's Day", 1, 1),
        Holiday("Martin Luther King Jr. Day", 1, weekday=MONDAY, nth=3),
        Holiday("Presidents' Day", 2, weekday=MONDAY, nth=3),
        Holiday("Memorial Day", 5, weekday=MONDAY, nth=LAST),
        Holiday("Independence Day", 7, 4),
        Holiday("Labor Day", 9, weekday=MONDAY, nth=1),
        Holiday("Veterans Day", 11, 11),
        Holiday("Thanksgiving Day", 11, weekday=THURSDAY, nth=4),
        Holiday("Christmas Day", 12, 25),
    ),
    "ES": (
        Holiday("Año Nuevo", 1, 1),
        Holiday("Epifanía del Señor", 1, 6),
        Holiday("San José", 3, 19),
        Holiday("Fiesta del Trabajo", 5, 1),
        Holiday("Asunción de la Virgen", 8, 15),
        Holiday("Fiesta Nacional de España", 10, 12),
        Holiday("Todos los Santos", 11, 1),
        Holiday("Día de la Constitución", 12, 6),
        Holiday("Inmaculada Concepción", 12, 8),
        Holiday("Navidad", 12, 25),
    ),
    "IT": (
        Holiday("Capodanno", 1, 1),
        Holiday("Epifania", 1, 6),
        Holiday("Festa della Liberazione", 4, 25),
        Holiday("Festa dei Lavoratori", 5, 1),
        Holiday("Festa della Repubblica", 6, 2),
        Holiday("Ferragosto", 8, 15),
        Holiday("San Gennaro", 9, 19),
        Holiday("Ognissanti", 11, 1),
        Holiday("Immacolata Concezione", 12, 8),
        Holiday("Natale", 12, 25),
        Holiday("Santo Stefano", 12, 26),
    ),
}
