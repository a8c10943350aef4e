"""Fixed random and ordinary tokens, which together use every character of a token.

They are the same in every run. The character models of secrets learn from them
beside the tokens of a corpus, whose known secrets may all be of one alphabet.
"""

from __future__ import annotations

import hashlib
from string import ascii_lowercase, ascii_uppercase, digits

#: Alphabets of keys: Base64 and its form for URLs, letters and digits, one case and digits, hexadecimal.
ALPHABETS = [
    ascii_uppercase + ascii_lowercase + digits + "+/", ascii_uppercase + ascii_lowercase + digits + "-_",
    ascii_uppercase + ascii_lowercase + digits, ascii_lowercase + digits, ascii_uppercase + digits,
    "0123456789abcdef", "0123456789ABCDEF"]

WORDS = """
    access account action active address after agent alert amount analysis answer archive array article asset author
    backup balance batch before billing binary block branch browser buffer build button cache calendar callback
    category change channel character check child client cluster code collection column command comment commit
    company compare complete config connection container content context control cookie count country create current
    customer data database date debug default delete delivery description design detail device directory display
    document domain download driver dynamic edit element email enable encoding engine entry error event example
    exception execute expected export extension factory feature field file filter final first folder format forward
    frame function general generate global graph group handler hash header height help history home host image import
    index info input install instance interface internal invoice item job join json key keyboard label language last
    layout length level library license limit line link list load local location log login machine main manager map
    market master match maximum member memory menu message method minimum mobile model module monitor month mouse
    name network new next node normal not notice number object offset open operation option order output owner
    package page parameter parent parse password path payment people percent period person phone picture platform
    player plugin point policy position power prefix price print private process product profile program project
    property protocol provider public query queue quick range rate read record region register release remote
    remove render replace report request require reset resource response result return review role root route row
    rule sample save scale schedule schema screen script search section security select sequence server service
    session setting shape share simple single size sort source space special stack standard start state static
    status step storage store stream string structure style subject submit success summary support switch system
    table target task template test text theme thread time title token tool total trace transaction transfer type
    unique unit update upload url usage user utility valid value variable vector version video view visible volume
    warning web website week widget width window word work worker world wrapper write year zone
    arbeit beitrag daten einstellung fahrzeug gesellschaft gesundheit geschwindigkeit haftpflicht leistung
    schreiben sicherheit versicherung verwaltung wirtschaft zeitung
    ancienne beaucoup bibliotheque chemin connaissance gouvernement heureusement quelque travail
    ayuntamiento conocimiento desarrollo empresa informacion mercado pregunta trabajo""".split()


def _numbers(seed: str, n: int, below: int) -> list[int]:
    """``n`` numbers below ``below``, at most 256, that follow from the seed alone."""
    found, block = [], 0
    while len(found) < n:
        found += [b % below for b in hashlib.sha512(f"{seed}/{block}".encode()).digest() if b < 256 // below * below]
        block += 1
    return found[:n]


def random_tokens() -> list[str]:
    """200 tokens of 64 characters from each alphabet, some with the padding of Base64."""
    tokens = ["".join(alphabet[i] for i in _numbers(f"{kind}-{number}", 64, len(alphabet)))
              for kind, alphabet in enumerate(ALPHABETS) for number in range(200)]
    return [token + "=" * (number % 3) if number < 400 else token for number, token in enumerate(tokens)]


def ordinary_tokens() -> list[str]:
    """Identifiers, paths, settings, numbers, dates and rulers, built from ``WORDS``."""
    tokens = []
    for number in range(600):
        picks = _numbers(f"words-{number}", 10, 256)
        words = [WORDS[(picks[i] * 256 + picks[i + 1]) % len(WORDS)] for i in range(0, 8, 2)]
        titles, digit = [w.title() for w in words], picks[8] % 100
        date = f"{1990 + picks[8] % 50}-{1 + picks[9] % 12:02}-{1 + picks[8] % 28:02}"
        tokens += [
            "".join(words), words[0] + "".join(titles[1:]), "".join(titles) + str(digit), "_".join(words),
            "_".join(words).upper(), "-".join(words), "/" + "/".join(words), f"{'-'.join(words[:2])}-{date}",
            f"{words[0]}_{words[1]}={words[2]}{digit}", f"/{words[0]}/{date.replace('-', '/')}/{words[1]}+{words[2]}",
            f"{date}_{picks[9] * 1000 + picks[8]:08}", "-".join(titles), "-_=+/"[number % 5] * 40]
    return tokens + ["0123456789" * 4, "0" * 20, ascii_lowercase, ascii_uppercase]
