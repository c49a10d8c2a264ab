"""Lookup tables for detecting personal names and generating surrogate names."""

LATIN, CYRILLIC, GREEK = "L", "C", "G"
FEMININE, MASCULINE, UNSTATED = "f", "m", "x"

# Common given names, keyed by script and typical gender.
GIVEN_NAMES = {
    (
        LATIN,
        FEMININE,
    ): """
        Alice Amelia Anna Barbara Carmen Charlotte Chiara Claire Claudia Elena Elizabeth Emily Emma
        Fatima Francesca Giulia Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda
        Lisa Lucia Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sarah Sofia
        Sophie Susan Ursula
    """.split(),
    (
        LATIN,
        MASCULINE,
    ): """
        Ahmed Andrew Antonio Bob Carlos Charles Daniel David Edward Francesco François George
        Giovanni Giuseppe Hans Henry Jacques James Javier John José Joseph Juan Klaus Luis Marco
        Mario Matthew Michael Miguel Mohammed Paolo Paul Pedro Peter Pierre Richard Robert Stefan
        Thomas William Wolfgang
    """.split(),
    (
        CYRILLIC,
        FEMININE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        CYRILLIC,
        MASCULINE,
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Пётр Сергей
    """.split(),
    (GREEK, FEMININE): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        GREEK,
        MASCULINE,
    ): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics, mapped to the gender they indicate.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Frau Madame Mme Señora Sra Signora госпожа κυρία".split(), FEMININE
    ),
    **dict.fromkeys(
        "Mr Herr Herrn Monsieur Señor Signor господин κύριος".split(), MASCULINE
    ),
    **dict.fromkeys("Dr Prof Mx".split(), UNSTATED),
}

# Gendered suffixes of Russian and Greek surnames. Surrogates preserve them.
SURNAME_ENDINGS = (
    "ова ева ина ская ов ев ин ский ος ου ης ας ός ού ής άς η α ή ά".split()
)

# Consonants, vowels, and feminine and masculine given-name suffixes, keyed by script.
PHONEMES_BY_SCRIPT = {
    LATIN: ("bcdfghklmnprstvz", "aeiou", {FEMININE: "a", MASCULINE: "o"}),
    CYRILLIC: ("бвгдзклмнпрстфхш", "аеиоу", {FEMININE: "а", MASCULINE: "ий"}),
    GREEK: ("βγδζθκλμνπρτφχ", "αειου", {FEMININE: "α", MASCULINE: "ος"}),
}
