"""Message texts the voting machines write, kept exactly (accents included).

These strings are data: the machines log them verbatim, so matching must use
the same bytes.
"""

# "Voter was enabled": the start of a vote for the adjacent-pair rule.
ENABLED_MARKER = "Eleitor foi habilitado"
# "Waiting for the voter's title to be typed": the start of a vote for the
# per-file session rule.
START_MARKER = "Aguardando digitação do título"
# "The voter's vote was counted": the end of a vote in both rules.
END_MARKER = "O voto do eleitor foi computado"

# Location headers written at the top of each log, in the order the machine
# writes them: (output column, message prefix).
HEADER_PREFIXES = (
    ("round", "Turno da UE:"),
    ("device_model", "Identificação do Modelo de Urna:"),
    ("municipality", "Município:"),
    ("zone", "Zona Eleitoral:"),
    ("polling_place", "Local de Votação:"),
    ("section", "Seção Eleitoral:"),
)
HEADERS = tuple(name for name, _ in HEADER_PREFIXES)

# Day on which each election round was held (UTC midnight), keyed by the
# round part of a dataset tag such as 2024_2t_SP.
ROUND_ELECTION_DAY = {"1t": "2024-10-06 00:00:00", "2t": "2024-10-27 00:00:00"}

# Level names the machines use for warnings and errors.
ALERT_LEVEL = "ALERTA"
ERROR_LEVEL = "ERRO"
