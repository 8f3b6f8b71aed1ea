"""Reference data for detecting and replacing person names (per script) and street names."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ScriptNames:
    """Common given names and surname components for one script. All lists are space-separated.

    A surrogate surname is a sequence of ``syllables``. It keeps the original's ending if that is
    one of the ``gendered_endings``, and otherwise uses one of the ``endings``. An unlisted given
    name of known gender uses one of the ``female_endings`` or ``male_endings``.
    """

    name: str
    female: str
    male: str
    syllables: str
    endings: str
    gendered_endings: str
    female_endings: str
    male_endings: str


SCRIPTS = (
    ScriptNames(
        "Latin",
        female=(
            "Alice Amélie Ana Anna Barbara Camille Carmen Chloé Claire Elena Elizabeth Emily Emma "
            "Fatima Hannah Ingrid Isabel Jane Jennifer Julia Katrin Laura Linda Lucía Maria María "
            "Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofía Sophie Susan"
        ),
        male=(
            "Ahmed Alejandro Andreas Antoine Antonio Bob Carlos Charles Daniel David Diego "
            "François Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Lukas "
            "Manuel Michael Miguel Nicolas Pablo Paul Peter Pierre Rahul Richard Robert Stefan "
            "Thomas William"
        ),
        syllables="bal ber cor dal fen gar hol jan kel lan mor nor pel ras sel tor val wes",
        endings="by den ford ley man ner son ton",
        gendered_endings="ová ova ov ska ski dóttir",
        female_endings="a ella ia ina",
        male_endings="an ick o us",
    ),
    ScriptNames(
        "Cyrillic",
        female="Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей",
        syllables="бар вол гор дем зар кор лан мир нов пол род сав тар фед",
        endings="енко ич ук ых",
        gendered_endings="ова ева ёва ина ская ов ев ёв ин ский",
        female_endings="ана ия ета",
        male_endings="ан ий ис",
    ),
    ScriptNames(
        "Greek",
        female="Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία",
        male="Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
        syllables="βαλ γαρ δημ ζαφ καρ λαμ μαν νικ παπ σαρ τασ χαρ",
        endings="έλη ίδη όγλου",
        gendered_endings="όπουλος οπούλου ίδης ίδου άκης άκη ος ου ης η ας α",
        female_endings="ία ίνα ούλα",
        male_endings="άς ής ός",
    ),
)

# Honorifics that precede a name, keyed by the gender they indicate.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа",
    "male": "Mr Herr Monsieur Señor господин",
    None: "Dr Prof",
}
# Particles that can appear within a person's name.
NAME_PARTICLES = "da de del den der di van von"

# Street types per language, and the particles that may precede the street name.
ENGLISH_STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Crescent Lane Road Rd Street St Terrace"
)
FRENCH_STREET_TYPES = "allée avenue boulevard chemin impasse quai rue"
GERMAN_STREET_TYPES = "allee gasse strasse straße"
SPANISH_STREET_TYPES = "Avenida Calle Paseo Plaza"
STREET_PARTICLES = "de del des du la las los"
