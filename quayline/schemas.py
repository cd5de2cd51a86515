"""Schemas for the source datasets (subjects) and the two curated fact tables."""

import re
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition: DataFrame column name, file header and Spark type."""

    name: str
    header: str
    type: str = "string"


Layout = Sequence[Field]

# Datasets that a yearly delivery can contain, as they appear in its file names.
SUBJECTS = (
    "Atracacao",
    "Carga",
    "Carga_Conteinerizada",
    "Carga_Hidrovia",
    "Carga_Regiao",
    "Carga_Rio",
    "CargaAreas",
    "TaxaOcupacao",
    "TaxaOcupacaoComCarga",
    "TaxaOcupacaoTOAtracacao",
    "TemposAtracacao",
    "TemposAtracacaoParalisacao",
)

# Columns of the five documented datasets, with their source headers, in file order.
CALL_ID = Field("id_atracacao", "IDAtracacao", "bigint")
CARGO_ID = Field("id_carga", "IDCarga", "bigint")
CONTENT_WEIGHT = Field("peso_conteinerizado", "VLPesoCargaConteinerizada")

CALL_PLACE = (
    Field("cdtup", "CDTUP"),
    Field("id_berco", "IDBerco"),
    Field("berco", "Berço"),
    Field("porto_atracacao", "Porto Atracação"),
    Field("apelido_instalacao", "Apelido Instalação Portuária"),
    Field("complexo_portuario", "Complexo Portuário"),
    Field("tipo_autoridade", "Tipo da Autoridade Portuária"),
)
CALL_TIMES = (
    Field("data_atracacao", "Data Atracação"),
    Field("data_chegada", "Data Chegada"),
    Field("data_desatracacao", "Data Desatracação"),
    Field("data_inicio_operacao", "Data Início Operação"),
    Field("data_termino_operacao", "Data Término Operação"),
)
CALL_DETAILS = (
    Field("tipo_operacao", "Tipo de Operação"),
    Field("nacionalidade_armador", "Nacionalidade do Armador"),
    Field("flag_mc_operacao", "FlagMCOperacaoAtracacao"),
    Field("terminal", "Terminal"),
    Field("municipio", "Município"),
    Field("uf", "UF"),
    Field("sguf", "SGUF"),
    Field("regiao_geografica", "Região Geográfica"),
)
CALL_HOURS = (
    Field("t_espera_atracacao", "TEsperaAtracacao"),
    Field("t_espera_inicio_op", "TesperaInicioOp"),
    Field("t_operacao", "TOperacao"),
    Field("t_espera_desatracacao", "TEsperaDesatracacao"),
    Field("t_atracado", "TAtracado"),
    Field("t_estadia", "TEstadia"),
)

# Port call event columns, in chronological order.
CALL_EVENTS = (
    "data_chegada",
    "data_atracacao",
    "data_inicio_operacao",
    "data_termino_operacao",
    "data_desatracacao",
)

CALLS = (CALL_ID, *CALL_PLACE, *CALL_TIMES, *CALL_DETAILS)
DURATIONS = (CALL_ID, *CALL_HOURS)
STOPPAGES = (
    CALL_ID,
    Field("motivo", "Motivo"),
    Field("data_inicio", "Data Início"),
    Field("data_fim", "Data Fim"),
)
CARGO = (
    CARGO_ID,
    CALL_ID,
    Field("origem", "Origem"),
    Field("destino", "Destino"),
    Field("cd_mercadoria", "CDMercadoria"),
    Field("tipo_navegacao", "Tipo Navegação"),
    Field("natureza_carga", "Natureza da Carga"),
    Field("sentido", "Sentido"),
    Field("acondicionamento", "Carga Geral Acondicionamento"),
    Field("teu", "TEU"),
    Field("peso_bruto", "VLPesoCargaBruta"),
)
CONTENTS = (
    CARGO_ID,
    Field("cd_mercadoria_conteinerizada", "CDMercadoriaConteinerizada"),
    CONTENT_WEIGHT,
)

SUBJECT_LAYOUTS = {
    "Atracacao": CALLS,
    "Carga": CARGO,
    "Carga_Conteinerizada": CONTENTS,
    "TemposAtracacao": DURATIONS,
    "TemposAtracacaoParalisacao": STOPPAGES,
}

# Columns of the curated fact tables, with their headers, in file order.
PORT_CALL_FACT = (
    CALL_ID,
    *CALL_PLACE,
    *(replace(field, type="timestamp_ntz") for field in CALL_TIMES),
    Field("ano_inicio_operacao", "Ano da data de início da operação", "int"),
    Field("mes_inicio_operacao", "Mês da data de início da operação"),
    *CALL_DETAILS,
    *CALL_HOURS,
)
CARGO_DERIVED = (
    Field("conteinerizada", "Carga_Conteinerizada", "boolean"),
    CONTENT_WEIGHT,
    Field("peso_liquido", "Peso_liquido"),
)
CARGO_FACT = (*CARGO, *CARGO_DERIVED)

# Optional last field of a layout: a map of the file's other columns, keyed by lowercase header.
UNDECLARED = Field("undeclared", "UndeclaredColumns", "map<string,string>")


def names(layout: Layout) -> list[str]:
    """Return the DataFrame column names of a layout, in order."""
    return [field.name for field in layout]


def declared_fields(layout: Layout) -> Layout:
    """Return the fields that map to a single file column, excluding `UNDECLARED`."""
    return tuple(field for field in layout if field != UNDECLARED)


def as_string_layout(layout: Layout) -> Layout:
    """Return the layout with every field typed as string, for reading raw values unchanged."""
    return tuple(replace(field, type="string") for field in layout)


def fields_from_headers(headers: Iterable[str], beside: Layout = ()) -> Layout:
    """Build ASCII-named string fields for undeclared headers: `Observação` becomes `observacao`.

    A name or header that collides with one in `beside`, or an earlier one, gets a numeric suffix.
    """
    used_names = {field.name for field in beside}
    used_headers = {field.header.lower() for field in beside}
    return tuple(
        Field(
            _reserve_unique_name(_normalise_header(header), used_names),
            _reserve_unique_name(header, used_headers),
        )
        for header in headers
    )


def _normalise_header(header: str) -> str:
    ascii_header = (
        unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode()
    )
    return "_".join(re.findall("[a-z0-9]+", ascii_header.lower())) or "column"


def _reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    name, suffix = base_name, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name.lower())
    return name
