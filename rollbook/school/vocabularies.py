"""Categorical labels used by the school's source systems, in canonical Portuguese spelling."""

from rollbook.functions.labels import Vocabulary

NOT_PROVIDED = "Não informado"

SUBJECT = Vocabulary(
    (
        "Matemática",
        "Física",
        "Química",
        "Biologia",
        "História",
        "Geografia",
        "Português",
        "Inglês",
        "Filosofia",
        "Sociologia",
        "Redação",
    ),
    aliases=(("Mat.", "Matemática"),),
)
CITY = Vocabulary(
    (
        "Fortaleza",
        "Maracanaú",
        "Eusébio",
        "Juazeiro do Norte",
        "Sobral",
        "Caucaia",
        "Crato",
        "Horizonte",
        "Aquiraz",
        "Itapipoca",
        "Pacatuba",
    )
)
UNIT = Vocabulary(("Aldeota", "Centro", "Online", "Sul"))
MODALITY = Vocabulary(("Online", "Presencial", "Híbrido"))
DEVICE = Vocabulary(("Celular", "Desktop", "Papel", "Tablet"))
DIFFICULTY = Vocabulary(("Fácil", "Média", "Difícil"))
SCHOOL_TYPE = Vocabulary(("Pública", "Privada", "Federal", NOT_PROVIDED))
CHANNEL = Vocabulary(("Instagram", "Google", "Indicação", "WhatsApp", "Feira escolar"))
YES_NO = Vocabulary(("Sim", "Não", "Parcial"))
SEAT_TYPE = Vocabulary(("Ampla concorrência", "Cota escola pública", "PCD", "PPI"))
ROUTE = Vocabulary(
    ("1ª chamada", "2ª chamada", "Lista de espera", "SISU", "Vestibular próprio")
)
TEACHER_STATUS = Vocabulary(("Ativo", "Inativo"))
ENROLMENT_STATUS = Vocabulary(("Ativa", "Cancelada", "Concluída", "Trancada"))
EXAM_STATUS = Vocabulary(("Finalizado", "Ausente", "Incompleto"))
ATTENDANCE_STATUS = Vocabulary(("Presente", "Atrasado", "Ausente", "Justificado"))

# Labels that the report logic depends on.
ATTENDED_STATUSES = ("Presente", "Atrasado")
FINISHED_STATUS = "Finalizado"
CANCELLED_STATUS = "Cancelada"
OPEN_SEAT = "Ampla concorrência"
QUOTA_SEATS = ("Cota escola pública", "PCD", "PPI")
