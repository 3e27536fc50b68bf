"""Business constants of the literacy indicator.

The cutoff, the status labels and the placeholder texts are part of the
published indicator: consumers match on these exact strings, so they are
kept together here and passed to the operators as parameters.
"""

# Score at or above which a child (or a mean) counts as literate; inclusive.
CUTOFF = 743.0

# Valid score range of the reading test, inclusive.
SCORE_MIN = 0.0
SCORE_MAX = 1000.0

# Valid range of a literacy rate in percent, inclusive.
RATE_MIN = 0.0
RATE_MAX = 100.0

# Status labels of Gold computed from student means (met, below, no data).
MET = "Meta Atingida (≥ 743 pts)"
BELOW = "Atenção (< 743 pts)"
NO_DATA = "Sem Dados"

# Status labels of official Gold, built from the published municipal mean.
MET_OFFICIAL = "Meta Atingida (≥ 743 pts SAEB)"
BELOW_OFFICIAL = "Atenção (< 743 pts SAEB)"

# Placeholder texts for the social vulnerability column, per Gold flavour.
NOT_INFORMED_OFFICIAL = "Não Informado"
NOT_INFORMED_THREE_WAY = "Não Informada"
NOT_INFORMED_SERVING = "Não informado"

# Default state code of the serving view when the state column is missing.
DEFAULT_STATE = "BR"

# Quality gate: check names and verdict texts.
CHECK_UNIQUE = "Unicidade: id_municipio único por linha"
CHECK_NOT_NULL = "Completude: status_alfabetizacao sem nulos"
CHECK_NON_NEGATIVE = "Validade: qtd_alunos_avaliados >= 0"
CHECK_ACCEPTED = "Consistência: status dentro do padrão SAEB"
PASSED = "✅ PASSOU"
FAILED = "❌ FALHOU"

# Dashboard status card text.
SERVICE_STATUS = "Operacional 🟢"

# Streaming ingestion type written on each replayed record.
STREAM_INGESTION_TYPE = "STREAMING"

# Assessment fields of the landed student CSV files, by header name.
STUDENT_CSV_COLUMNS = ["ID_ALUNO", "CO_MUNICIPIO", "IN_PRESENCA_LP", "VL_PROFICIENCIA_LP", "ANO"]

# Free-text field that some student files have.
STUDENT_CSV_NOTE = "TX_OBSERVACAO"

# Expected headers of landed CSV files, by landing folder.
EXPECTED_CSV_HEADERS = {
    "raw/ts_aluno/": ["ID_ALUNO", "CO_MUNICIPIO", "IN_PRESENCA_LP", "VL_PROFICIENCIA_LP", "ANO"],
    "raw/ts_municipio/": ["CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF", "VL_MEDIA_LP", "PC_ALUNO_ALFABETIZADO"],
    "raw/ts_estado/": ["CO_UF", "SG_UF", "NO_UF"],
}

# Bronze table of each landed file, by path prefix (first match wins).
BRONZE_SOURCES = [
    ("raw/ts_aluno/", "TS_ALUNO"),
    ("raw/ts_municipio/", "TS_MUNICIPIO"),
    ("raw/ts_estado/", "TS_ESTADO"),
    ("raw/metas/metas_municipios", "metas_municipios"),
    ("raw/metas/metas_ufs", "metas_ufs"),
]

# Text tokens that mean "no value" in landed CSV fields.
NULL_TOKENS = ["", "NA", "nan"]

# Municipality codes carry their state code in the digits above this divisor.
STATE_CODE_DIVISOR = 100000
