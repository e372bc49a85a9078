"""Reference data for surrogates: writing systems, personal names and street types."""

from __future__ import annotations

from typing import NamedTuple


class Script(NamedTuple):
    """A writing system: its Unicode name, letters for synthetic words, and common given names.

    ``family_ending`` matches gendered family name suffixes. No suffix ends in one of the
    ``consonants``, so a generated stem never matches by accident.
    """

    name: str
    consonants: str
    vowels: str
    family_ending: str
    female: str
    male: str


SCRIPTS = (
    Script(
        "Latin",
        consonants="bcdfghklmnprstvz",
        vowels="aeiou",
        family_ending="sdóttir|ová|ska|ski",
        female="""Aisha Alice Amanda Amélie Anna Barbara Carmen Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina
        Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Nathalie Olivia Patricia
        Priya Rachel Sabine Sandra Sarah Sofia Sophie Susan Ursula""",
        male="""Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher
        Daniel David Diego Edward François George Hans Henry Jacques James Javier John José Joseph
        Juan Jürgen Kevin Klaus Louis Luis Matthew Michael Miguel Mohammed Nicolas Omar Pablo Paul
        Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang""",
    ),
    Script(
        "Cyrillic",
        consonants="бгдзклмпрстш",
        vowels="аеиоу",
        family_ending="[оеё]ва?|ина?|ская|ский",
        female="Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей",
    ),
    Script(
        "Greek",
        consonants="βγδζκλμνπρτφ",
        vowels="αειο",
        family_ending="[αάηή]ς?|[οό]ς|ο[υύ]",
        female="Άννα Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
        male="Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
    ),
)

# Pools of interchangeable given names, one per script and gender.
GIVEN_NAME_POOLS = tuple(
    pool.split() for script in SCRIPTS for pool in (script.female, script.male)
)
GIVEN_NAMES = tuple(name for pool in GIVEN_NAME_POOLS for name in pool)

# Street name suffixes.
STREET_TYPES = (
    "Avenue Boulevard Crescent Drive Highway Lane Road Square Street Terrace".split()
)

# Honorifics. Capitalised words that follow one are treated as a name.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Sra".split()
