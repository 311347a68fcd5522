-- The columns that hold a label: their kind, their listed labels and their default.
WITH lists (vocabulary, labels) AS (VALUES
    ('subject', ['Matemática', 'Física', 'Química', 'Biologia', 'História', 'Geografia', 'Português',
                 'Inglês', 'Filosofia', 'Sociologia', 'Redação']),
    ('city', ['Fortaleza', 'Maracanaú', 'Eusébio', 'Juazeiro do Norte', 'Sobral', 'Caucaia', 'Crato',
              'Horizonte', 'Aquiraz', 'Itapipoca', 'Pacatuba']),
    ('unit', ['Aldeota', 'Centro', 'Online', 'Sul']),
    ('modality', ['Online', 'Presencial', 'Híbrido']),
    ('device', ['Celular', 'Desktop', 'Papel', 'Tablet']),
    ('difficulty', ['Fácil', 'Média', 'Difícil']),
    ('school', ['Pública', 'Privada', 'Federal', 'Não informado']),
    ('channel', ['Instagram', 'Google', 'Indicação', 'WhatsApp', 'Feira escolar']),
    ('yes_no', ['Sim', 'Não', 'Parcial']),
    ('seat_type', ['Ampla concorrência', 'Cota escola pública', 'PCD', 'PPI']),
    ('route', ['1ª chamada', '2ª chamada', 'Lista de espera', 'SISU', 'Vestibular próprio']),
    ('teacher_status', ['Ativo', 'Inativo']),
    ('enrolment_status', ['Ativa', 'Cancelada', 'Concluída', 'Trancada']),
    ('exam_status', ['Finalizado', 'Ausente', 'Incompleto']),
    ('attendance_status', ['Presente', 'Atrasado', 'Ausente', 'Justificado'])
), uses (table_name, column_name, kind, vocabulary, default_label) AS (VALUES
    ('professores', 'materia_principal', 'category', 'subject', NULL),
    ('professores', 'status_professor', 'category', 'teacher_status', NULL),
    ('professores', 'unidade_base', 'category', 'unit', NULL),
    ('estudantes', 'cidade', 'place', 'city', NULL),
    ('estudantes', 'escola_origem', 'category', 'school', 'Não informado'),
    ('estudantes', 'canal_captacao', 'category', 'channel', 'Não informado'),
    ('ofertas_curso', 'unidade', 'category', 'unit', NULL),
    ('ofertas_curso', 'materia', 'category', 'subject', NULL),
    ('ofertas_curso', 'modalidade', 'category', 'modality', NULL),
    ('matriculas', 'materia_declarada', 'category', 'subject', NULL),
    ('matriculas', 'status_matricula', 'category', 'enrolment_status', 'Não informado'),
    ('matriculas', 'origem_captacao', 'category', 'channel', 'Não informado'),
    ('aprovacoes', 'universidade', 'acronym', NULL, NULL),
    ('aprovacoes', 'modalidade_vaga', 'category', 'seat_type', 'Não informado'),
    ('aprovacoes', 'chamada', 'category', 'route', NULL),
    ('aprovacoes', 'bolsa_aprovacao', 'category', 'yes_no', 'Não informado'),
    ('aprovacoes', 'campus', 'place', 'city', NULL),
    ('simulados', 'materia', 'category', 'subject', NULL),
    ('simulados', 'dificuldade', 'category', 'difficulty', 'Não informado'),
    ('resultados_sim', 'status_realizacao', 'category', 'exam_status', 'Não informado'),
    ('resultados_sim', 'dispositivo', 'category', 'device', 'Não informado'),
    ('resultados_sim', 'unidade_aplicacao', 'category', 'unit', 'Não informado'),
    ('aulas', 'materia', 'category', 'subject', NULL),
    ('aulas', 'modalidade_aula', 'category', 'modality', 'Não informado'),
    ('presencas_aulas', 'status_presenca', 'category', 'attendance_status', 'Não informado')
)
SELECT *, list_transform(labels, lambda label: replace(strip_accents(lower(label)), 'ª', 'a')) AS match_keys
FROM uses LEFT JOIN lists USING (vocabulary)
