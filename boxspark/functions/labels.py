"""Spanish and English labels for report files."""

from typing import NamedTuple

SPANISH = "Castellano"
ENGLISH = "English"
LANGUAGES = (SPANISH, ENGLISH)


class Label(NamedTuple):
    spanish: str
    english: str

    def text(self, lang: str) -> str:
        if lang not in LANGUAGES:
            raise ValueError(f"the language must be one of {LANGUAGES}, not {lang!r}")
        return self.spanish if lang == SPANISH else self.english

    @property
    def sql(self) -> str:
        """SQL expression that selects the translation based on the row's ``lang`` column."""
        return f"if(lang = '{SPANISH}', '{self.spanish}', '{self.english}')"


# Report headers, keyed by column name.
HEADERS = {
    "player": Label("Nombre", "Name"),
    "team": Label("Equipo", "Team"),
    "games": Label("Partidos", "Games"),
    "minutes": Label("Minutos", "Minutes"),
    "pts": Label("Puntos", "Points"),
    "t2m": Label("T2 Anotados", "2PM"),
    "t2a": Label("T2 Lanzados", "2PA"),
    "t2_pct": Label("% T2", "% 2P"),
    "t3m": Label("T3 Anotados", "3PM"),
    "t3a": Label("T3 Lanzados", "3Pa"),
    "t3_pct": Label("% T3", "% 3P"),
    "t1m": Label("T1 Anotados", "FTM"),
    "t1a": Label("T1 Lanzados", "FTA"),
    "t1_pct": Label("% T1", "% T1"),
    "orb": Label("Reb. Ofensivos", "OREB"),
    "drb": Label("Reb. Defensivos", "DREB"),
    "reb": Label("Rebotes", "REB"),
    "ast": Label("Asistencias", "AST"),
    "stl": Label("Robos", "STL"),
    "tov": Label("Perdidas", "TOV"),
    "blk": Label("Tapones", "BLK"),
    "blkr": Label("Tapones Recibidos", "BLKr"),
    "dunk": Label("Mates", "Dunks"),
    "pf": Label("Faltas Cometidas", "PF"),
    "pfr": Label("Faltas Recibidas", "PFr"),
    "val": Label("Valoracion", "PIR"),
    "ast_pct": Label("% Asist", "AST%"),
    "efg": Label("% Tiro Efectivo", "eFG%"),
    "ts": Label("% Tiro Verdadero", "TS%"),
    "gscore": Label("GScore", "GScore"),
    "ft_rate": Label("TLR%", "FTR"),
    "sc_poss": Label("Posesiones Anotadas", "Scored Poss."),
    "nsc_poss": Label("Posesiones No Anotadas", "Non-scored Poss."),
    "floor_pct": Label("Floor Percentage", "Floor Percentage"),
    "pps": Label("Puntos por Tiro", "PPS"),
    "reb_pct": Label("% Rebotes", "TRB%"),
    "drb_pct": Label("% Rebotes Def", "DRB%"),
    "orb_pct": Label("% Rebotes Of", "ORB%"),
    "stl_pct": Label("% Robos", "STL%"),
    "touches": Label("Toques", "Touches"),
    "usage_pct": Label("Uso", "Usage"),
    "versatility": Label("Versatilidad", "Versatility"),
    "win_score": Label("Win Scores", "Win Scores"),
    "oer": Label("Eficiencia Ofensiva", "OER"),
    "der": Label("Eficiencia Defensiva", "DER"),
    "net": Label("Diferencia eficiencia", "Net"),
    "season": Label("Temporada", "Season"),
    "segment": Label("Condicion", "Condition"),
    "period": Label("Jornada", "Round"),
    "home_team": Label("Local", "Home"),
    "away_team": Label("Visitante", "Away"),
    "win": Label("Victoria", "Win"),
    "diff": Label("Diferencia", "Difference"),
    "starter": Label("Titular", "Initial 5"),
    "league_id": Label("Liga", "League"),
    "request_id": Label("Solicitud", "Request"),
    "place": Label("Puesto", "Place"),
    "path": Label("Archivo", "File"),
    "line_no": Label("Linea", "Line"),
    "row_index": Label("Indice", "Index"),
    "row_id": Label("Fila", "Row"),
    "cluster_label": Label("Cluster", "Cluster"),
}

# Header overrides for team reports.
TEAM_HEADERS = {
    "team": Label("Nombre", "Name"),
    "poss": Label("Posesiones", "Possessions"),
    "pace": Label("Ritmo", "Pace"),
    "oer": Label("OER", "OER"),
    "efg": Label("% TC Efectivo", "eFG%"),
    "play_pct": Label("% Jugada", "Play%"),
    "ft_rate": Label("Frec. TL", "FTA Rate"),
    "drb_pct": Label("% Reb Def", "DRB%"),
    "orb_pct": Label("% Reb Of", "ORB%"),
    "ast_rate": Label("% Assis", "Assist%"),
    "tov_rate": Label("% Perd", "TOV%"),
}

# Labels for the conditions used to segment games in reports.
CONDITIONS = {
    "all": Label("Media", "Average"),
    "won": Label("Victoria", "Win"),
    "lost": Label("Derrota", "Lost"),
    "home": Label("Local", "Local"),
    "away": Label("Visitante", "Away"),
    "starter": Label("Titular", "Initial5"),
    "bench": Label("Banquillo", "Bench"),
    "easy": Label("Facil", "Easy"),
    "tough": Label("Dificil", "Tough"),
    "top": Label("Equipos Top", "Top Teams"),
    "bottom": Label("Equipos Cola", "Bot. Teams"),
    "recent": Label("Ultimos 3", "Last 3"),
}

AGAINST = Label(" Rival", " Against")
ROUND = HEADERS["period"]
PHASE = Label("Fase", "Phase")
RANKED_PLAYER = Label("(jugador)", "(player)")
RANKED_VALUE = Label("(valor)", "(value)")


def numbered_label(prefix: str, number: str) -> str:
    """Return SQL for a zero-padded label such as 'Jornada 07'. Longer numbers are not truncated."""
    return f"{prefix} || if({number} BETWEEN 0 AND 9, ' 0', ' ') || string({number})"


def label_for_side(label: str) -> str:
    """Return SQL that appends the opponent suffix to ``label`` when ``side`` is 'rival'."""
    return f"{label} || if(side = 'rival', {AGAINST.sql}, '')"
