"""Film-refresh constants: key lists, synonym rules, null tokens and text patterns.

Everything that is specific to the scraped film pages and the catalog export lives
here, so the operators elsewhere stay generic and take these values as parameters.
"""

from __future__ import annotations

# Alternate-title infobox keys, gathered into one ``alt_titles`` map per record.
ALT_TITLE_KEYS: tuple[str, ...] = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French",
    "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune-Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
)

# Synonymous infobox keys: canonical key -> source keys, highest priority first.
# The canonical key's own value has the lowest priority.
SYNONYM_RULES: dict[str, tuple[str, ...]] = {
    "Writer(s)": ("Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by"),
    "Release date": ("Released", "Release Date", "Original release"),
    "Composer(s)": ("Theme music composer", "Music by"),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Running time": ("Length",),
}

# Presence rules that decide whether a scraped record describes a film.
DIRECTOR_KEYS: tuple[str, ...] = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Texts that the catalog export uses for a missing value.
CATALOG_NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "#N/A")

# Catalog columns in export order.
CATALOG_COLUMNS: tuple[str, ...] = (
    "id", "adult", "belongs_to_collection", "budget", "genres", "homepage", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
)

# Film id inside a catalog link: "tt" and seven digits.
IMDB_ID_PATTERN = r"(tt\d{7})"

# English month names, capitalized, in calendar order.
MONTH_NAMES: tuple[str, ...] = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Money text patterns (Java regex dialect).
# A dollar range: from the first "$" to the last dash on the line not followed by a
# lowercase letter; replaced by a single "$" so only the upper bound remains.
MONEY_RANGE_PATTERN = r"(?d)\$.*[-—–](?![a-z])"
# Citation marks such as "[12]" and the whitespace after them.
CITATION_PATTERN = r"(?U)\[\d+\]\s*"
# Word form ("$12.5 million") and digit-group form ("$1,234,567").
MONEY_WORD_FORM = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
MONEY_GROUP_FORM = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
MONEY_TOKEN_PATTERN = "(?iU)(" + MONEY_WORD_FORM + "|" + MONEY_GROUP_FORM + ")"

# Running time: hours with optional minutes, or bare minutes (case-sensitive).
DURATION_PATTERN = r"(?U)(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

# Release dates bounding the contradictory-date rule of the reconciliation.
CONFLICT_WIKI_AFTER = "1996-01-01"
CONFLICT_CATALOG_BEFORE = "1965-01-01"

# Rows per committed batch of a ratings load.
LOAD_BATCH_ROWS = 1_000_000

# Output of the reconciled movies table: (column, source column after the join).
MOVIES_COLUMNS: tuple[tuple[str, str], ...] = (
    ("imdb_id", "imdb_id"),
    ("kaggle_id", "kaggle_id"),
    ("title", "title_kaggle"),
    ("original_title", "original_title"),
    ("tagline", "tagline"),
    ("belongs_to_collection", "belongs_to_collection"),
    ("wikipedia_url", "url"),
    ("imdb_link", "imdb_link"),
    ("runtime", "runtime"),
    ("budget", "budget_kaggle"),
    ("revenue", "revenue"),
    ("release_date", "release_date_kaggle"),
    ("popularity", "popularity"),
    ("vote_average", "vote_average"),
    ("vote_count", "vote_count"),
    ("genres", "genres"),
    ("original_language", "original_language"),
    ("overview", "overview"),
    ("spoken_languages", "spoken_languages"),
    ("country", "country"),
    ("production_companies", "production_companies"),
    ("production_countries", "production_countries"),
    ("distributor", "distributor"),
    ("producers", "producers"),
    ("director", "director"),
    ("starring", "starring"),
    ("cinematography", "cinematography"),
    ("editors", "editors"),
    ("writers", "writers"),
    ("composers", "composers"),
    ("based_on", "based_on"),
)
