"""A small table of labelled web addresses that the address classifier learns from.

The site names are made up and stand below domains reserved for examples. They
name what a site offers: gambling, pills, adult content, quick loans, fake
goods, prize traps, adverts and cracked programs are blocked; news, teaching,
reference, public services, crafts and the like are allowed. Every name stands
below every domain, and each language has as many allowed names as blocked
ones, so neither the domain nor the language tells the classes apart. Allowed
names have twice as many addresses, since most sites are harmless.
"""

from __future__ import annotations

BLOCKED = {
    "en": """online-casino casino-bonus royal-slots lucky-jackpot poker-room sports-betting best-bets free-spins
        roulette-wins bingo-cash cheap-viagra discount-pills pills-online weight-loss-pills no-prescription-drugs
        pharmacy-deals hot-singles adult-cams xxx-videos sexy-dates porn-tube nude-chat payday-loans fast-cash-loans
        instant-credit easy-money get-rich-quick crypto-doubler replica-watches fake-designer-bags win-a-prize
        free-gift-cards claim-your-reward account-verify-login ad-clicks track-banner popup-ads cracked-software
        free-keygen-download torrent-warez casino-royale-club mega-casino slots-of-gold jackpot-city-slots
        poker-bonus online-poker bet-now live-betting-odds spin-and-win roulette-online bingo-bonus buy-viagra-online
        cheap-pills-shop diet-pills cheap-drugs online-pharmacy-discount singles-tonight adult-dating adult-videos
        free-porn xxx-cams sexy-cams nude-videos sex-chat fast-payday-cash instant-loans cheap-credit-loans
        make-money-fast easy-cash-online crypto-profits replica-handbags fake-watches free-prize-winner
        win-free-gift claim-your-prize verify-account-login ad-banner-clicks popup-track cracked-games-download
        warez-keygen""",
    "de": """online-spielcasino sportwetten-bonus gratis-freispiele billige-potenzpillen abnehmpillen-kaufen
        sexkontakte-heute porno-filme sofortkredit-ohne-schufa schnell-geld-verdienen gewinnspiel-gutschein
        replika-uhren werbe-klicks spielcasino-bonus sportwetten-online freispiele-ohne-einzahlung
        potenzpillen-kaufen billige-abnehmpillen sexkontakte-gratis gratis-porno-filme sofortkredit-online
        schnell-geld-ohne-arbeit gewinnspiel-gratis replika-taschen werbe-banner""",
    "fr": """casino-en-ligne paris-sportifs-bonus machines-a-sous-gratuites pilules-pas-cher pilules-minceur
        rencontres-sexe videos-porno credit-rapide-sans-dossier argent-facile gagnez-un-cadeau
        repliques-montres clics-publicite casino-bonus-gratuit paris-sportifs-en-ligne machines-a-sous-en-ligne
        pilules-minceur-pas-cher acheter-pilules sexe-rencontres-gratuites porno-gratuit credit-rapide-en-ligne
        gagner-argent-facile cadeau-gratuit-gagnant repliques-sacs-de-luxe publicite-banniere""",
    "es": """casino-en-linea apuestas-deportivas tragaperras-gratis pastillas-baratas pastillas-para-adelgazar
        citas-sexo videos-porno-gratis prestamos-rapidos dinero-facil gana-un-premio replicas-relojes
        clics-publicidad casino-bono-gratis apuestas-en-linea tragaperras-en-linea pastillas-baratas-online
        comprar-pastillas sexo-citas-gratis porno-gratis prestamos-rapidos-online ganar-dinero-facil
        premio-gratis-ganador replicas-bolsos-de-lujo publicidad-banner""",
}
ALLOWED = {
    "en": """morning-news city-herald evening-post world-report science-today nature-notes open-lectures math-lessons
        history-archive public-library town-council health-service weather-office museum-guide art-gallery
        garden-tips bread-recipes family-kitchen hiking-trails bird-watching travel-stories train-times
        local-football chess-club running-diary book-reviews poetry-corner film-notes music-theory guitar-school
        python-tutorial linux-handbook database-manual code-review-blog open-source-project physics-forum
        chemistry-course astronomy-club medical-journal law-review economics-letters language-school
        translation-help dictionary encyclopedia university-press research-institute student-union
        parents-advice school-board church-choir charity-fund volunteer-centre fire-brigade animal-shelter
        farm-shop wood-workshop knitting-patterns bicycle-repair car-maintenance house-building
        energy-saving solar-power water-supply river-trust forest-watch ocean-research climate-data
        election-results parliament-debates court-records tax-office job-centre pension-advice
        small-business-help trade-fair engineering-notes photo-album theatre-programme radio-station""",
    "de": """tageszeitung stadtanzeiger wissenschaft-heute naturkunde volkshochschule stadtbuecherei
        rathaus-nachrichten wetterdienst heimatmuseum gartenfreunde brot-backen wanderwege vogelkunde
        reiseberichte fahrplan-auskunft schachverein buchkritik musikschule rechtschreibung universitaet-forschung
        elternbeirat feuerwehr tierheim handwerkskammer""",
    "fr": """journal-du-matin gazette-locale sciences-et-avenir jardin-botanique bibliotheque-municipale
        mairie-infos meteo-regionale musee-histoire recettes-de-famille sentiers-de-randonnee
        carnets-de-voyage horaires-trains club-echecs critiques-de-livres ecole-de-musique cours-de-grammaire
        universite-recherche parents-eleves pompiers-volontaires refuge-animaux artisans-du-bois
        theatre-de-ville agriculture-locale sante-publique""",
    "es": """diario-de-la-manana gaceta-local ciencia-hoy jardin-botanico biblioteca-municipal
        ayuntamiento-noticias tiempo-regional museo-de-historia recetas-de-la-abuela rutas-de-senderismo
        cuadernos-de-viaje horarios-de-trenes club-de-ajedrez resenas-de-libros escuela-de-musica
        clases-de-gramatica universidad-investigacion padres-y-alumnos bomberos-voluntarios refugio-de-animales
        taller-de-madera teatro-de-la-ciudad agricultura-local salud-publica""",
}
DOMAINS = ("example.com", "example.net", "example.org")
HOST_STARTS = ("", "www.", "m.", "blog.")
PATHS = ("/{lang}/{number}", "/{lang}/{number}.html", "/{lang}/{name}/", "/{lang}/{number}/", "/{name}")
NUMBERS = (17, 305, 1482, 2960, 4071, 5638, 6254, 7319, 8846, 9523)


def labelled_urls() -> list[tuple[str, str, str, int]]:
    """Rows of name, host, path and blocked (0/1); below each domain, an allowed name has two addresses and a blocked one has one."""
    rows = []
    for blocked, names in enumerate((ALLOWED, BLOCKED)):
        for lang, listed in names.items():
            for i, name in enumerate(listed.split()):
                for k in range(len(DOMAINS) * (2 - blocked)):
                    path = PATHS[(i + k) % len(PATHS)].format(lang=lang, name=name, number=NUMBERS[(i // 5 + k) % len(NUMBERS)])
                    host = f"{HOST_STARTS[(i + k) % len(HOST_STARTS)]}{name}.{DOMAINS[k % len(DOMAINS)]}"
                    rows.append((name, host, path, blocked))
    return rows
