"""Detection rules for software, content and data licences.

Each rule is a regular expression matched against normalised text: lowercase words joined by single
spaces, so "v2.0," becomes ``v2 0``. The one UPPERCASE word in a rule is its prefilter keyword: the
rule is evaluated only on texts containing that word. ``~N`` matches up to N arbitrary words, and
``license`` also matches ``licence``.
"""

# Statements that a licence does not apply. These suppress overlapping matches and emit no label.
NEGATION_RULES = {
    None: [
        r"(not|no longer|never) (licensed|released|distributed|available|published) UNDER"
        r"( the| an?| any)?( terms of the)? [^ ]+",
        r"(not|no longer) COVERED by( the| an?)? [^ ]+",
        r"INCOMPATIBLE with( the)? [^ ]+",
        r"not (in|part of) the public DOMAIN",
    ],
}

# SPDX identifiers and canonical licence URLs.
TAG_RULES = {
    "0bsd": [r"SPDX license identifier 0bsd"],
    "agpl-3": [r"SPDX license identifier agpl 3 0", r"gnu org licenses AGPL"],
    "apache-2": [
        r"SPDX license identifier apache 2 0",
        r"APACHE org licenses license 2 0",
    ],
    "boost-1": [r"SPDX license identifier bsl 1 0", r"BOOST org license 1 0"],
    "bsd-2": [
        r"SPDX license identifier bsd 2 clause",
        r"OPENSOURCE org licenses? bsd 2 clause",
    ],
    "bsd-3": [
        r"SPDX license identifier bsd 3 clause",
        r"OPENSOURCE org licenses? bsd 3 clause",
    ],
    "cc-by": [r"CREATIVECOMMONS org licenses by"],
    "cc-by-nc": [r"CREATIVECOMMONS org licenses by nc"],
    "cc-by-nc-nd": [r"CREATIVECOMMONS org licenses by nc nd"],
    "cc-by-nc-sa": [r"CREATIVECOMMONS org licenses by nc sa"],
    "cc-by-nd": [r"CREATIVECOMMONS org licenses by nd"],
    "cc-by-sa": [r"CREATIVECOMMONS org licenses by sa"],
    "cc0": [
        r"SPDX license identifier cc0 1 0",
        r"CREATIVECOMMONS org publicdomain zero",
    ],
    "epl-1": [r"SPDX license identifier epl 1 0", r"ECLIPSE org legal epl v10"],
    "epl-2": [r"SPDX license identifier epl 2 0", r"ECLIPSE org legal epl (2 0|v20)"],
    "gfdl": [
        r"SPDX license identifier gfdl 1 [123]",
        r"gnu org (licenses|copyleft) FDL",
    ],
    "gpl-2": [
        r"SPDX license identifier gpl 2 0",
        r"GNU org licenses( old licenses)? gpl 2 0",
    ],
    "gpl-3": [r"SPDX license identifier gpl 3 0", r"GNU org licenses gpl 3 0"],
    "isc": [r"SPDX license identifier isc", r"OPENSOURCE org licenses? isc"],
    "lgpl-2": [
        r"SPDX license identifier lgpl 2 [01]",
        r"licenses( old licenses)? LGPL 2 [01]",
    ],
    "lgpl-3": [r"SPDX license identifier lgpl 3 0", r"gnu org licenses LGPL 3 0"],
    "mit": [
        r"SPDX license identifier mit",
        r"OPENSOURCE org licenses? mit",
        r"MIT license org",
    ],
    "mit-0": [r"SPDX license identifier mit 0"],
    "mpl-2": [r"SPDX license identifier mpl 2 0", r"MOZILLA org( en us)? mpl 2 0"],
    "odbl": [r"OPENDATACOMMONS org licenses odbl"],
    "odc-by": [r"OPENDATACOMMONS org licenses by"],
    "ofl": [r"SPDX license identifier ofl 1 [01]", r"scripts sil org OFL"],
    "public-domain": [r"CREATIVECOMMONS org publicdomain mark"],
    "unlicense": [r"SPDX license identifier unlicense", r"UNLICENSE org"],
    "zlib": [r"SPDX license identifier zlib"],
}

# Excerpts from licence texts and their standard notices.
LICENSE_TEXT_RULES = {
    "0bsd": [
        r"distribute this software for any purpose with or without fee is HEREBY granted"
    ],
    "agpl-3": [r"AFFERO general public license as published by ~6 version 3"],
    "apache-1": [r"includes software developed by the APACHE group"],
    "apache-2": [r"APACHE license version 2 0 the license you may not use this file"],
    "artistic": [r"maintains some SEMBLANCE of artistic control"],
    "beerware": [r"you think this stuff is worth it you can buy me a BEER"],
    "boost-1": [
        r"granted free of charge to any person or organization OBTAINING a copy"
    ],
    "bsd-2": [r"REDISTRIBUTION and use in source and binary forms"],
    "bsd-3": [
        r"redistribution and use in source and binary forms ~130 to ENDORSE or promote"
    ],
    "bsd-4": [
        r"redistribution and use in source and binary forms ~90 all ADVERTISING materials"
        r"( ~70 to endorse or promote)?"
    ],
    "commons-clause": [r"COMMONS clause license condition"],
    "gfdl": [r"with no INVARIANT sections( with)? no front cover texts"],
    "gpl-2": [r"GNU general public license as published by ~6 version 2"],
    "gpl-3": [
        r"GNU general public license as published by ~6 version 3",
        r"gnu general public license is a free COPYLEFT license",
    ],
    "hpnd": [
        r"and its documentation for any purpose and without fee is HEREBY granted"
    ],
    "isc": [
        r"distribute this software for any purpose with or without fee is HEREBY granted provided"
    ],
    "json": [r"the software shall be used for good not EVIL"],
    "lgpl-2": [
        r"GNU (lesser|library) general public license as published by ~6 version 2"
    ],
    "lgpl-3": [r"gnu LESSER general public license as published by ~6 version 3"],
    "mit": [
        r"permission is hereby granted free of charge to any person OBTAINING a copy"
    ],
    "mpl-2": [
        r"source code form is subject to the terms of the MOZILLA public license"
    ],
    "ofl": [r"to any person obtaining a copy of the FONT software"],
    "openssl": [r"includes software developed by the OPENSSL project"],
    "postgresql": [r"without fee and without a written agreement is HEREBY granted"],
    "unlicense": [r"free and UNENCUMBERED software released into the public domain"],
    "zlib": [r"the origin of this software must not be MISREPRESENTED"],
}

# Names of specific licences, including their version or conditions.
NAME_RULES = {
    "0bsd": [r"0BSD", r"zero clause BSD", r"BSD zero clause"],
    "afl": [r"ACADEMIC free license", r"AFL v?[123] [012]"],
    "agpl-3": [
        r"(gnu )?AFFERO (general public license|gpl)( version| v)? v?3",
        r"AGPL( version| v)? v?3",
        r"AGPLV3",
    ],
    "apache-1": [r"APACHE( software)? license( version| v)? v?1 [01]"],
    "apache-2": [
        r"APACHE( software| public)? license( version| v)? v?2",
        r"APACHE v?2( 0)? licensed?",
        r"under( the)? APACHE v?2",
    ],
    "artistic": [r"ARTISTIC license( version| v)? v?[12]", r"perl ARTISTIC license"],
    "beerware": [r"BEERWARE", r"BEER ware license"],
    "blue-oak": [r"blue OAK model license"],
    "boost-1": [r"BOOST software license"],
    "bsd-2": [
        r"BSD (2|two) clause",
        r"(2 clause|two clause|simplified) BSD",
        r"FREEBSD license",
    ],
    "bsd-3": [
        r"BSD (3|three) clause",
        r"(3|three) clause BSD",
        r"(new|modified|revised) BSD license",
    ],
    "bsd-4": [r"BSD (4|four) clause", r"(4 clause|four clause|original) BSD license"],
    "busl": [r"BUSINESS source license", r"BUSL 1 1"],
    "cc-by": [
        r"CC by",
        r"creative COMMONS (attribution|namensnennung|reconocimiento|atribución)",
    ],
    "cc-by-nc": [
        r"CC by nc",
        r"(creative commons )?ATTRIBUTION non ?commercial",
        r"(creative commons )?NAMENSNENNUNG nicht ?kommerziell",
        r"(creative commons )?ATTRIBUTION pas d utilisation commerciale",
        r"(creative commons )?ATRIBUCIÓN no ?comercial",
    ],
    "cc-by-nc-nd": [
        r"CC by nc nd",
        r"(creative commons )?ATTRIBUTION non ?commercial no ?deriv(s|atives?)",
    ],
    "cc-by-nc-sa": [
        r"CC by nc sa",
        r"(creative commons )?ATTRIBUTION non ?commercial share ?alike",
    ],
    "cc-by-nd": [r"CC by nd", r"(creative commons )?ATTRIBUTION no ?deriv(s|atives?)"],
    "cc-by-sa": [
        r"CC by sa",
        r"(creative commons )?ATTRIBUTION share ?alike",
        r"(creative commons )?NAMENSNENNUNG weitergabe unter gleichen bedingungen",
        r"(creative commons )?ATTRIBUTION partage dans les mêmes conditions",
        r"(creative commons )?ATRIBUCIÓN compartir ?igual",
    ],
    "cc0": [r"CC0", r"creative COMMONS (zero|cc0)", r"public domain DEDICATION"],
    "cddl": [r"common development and DISTRIBUTION license", r"CDDL v?1 [01]"],
    "cdla": [r"COMMUNITY data license agreement", r"CDLA (permissive|sharing)"],
    "cecill": [r"CECILL( [bc])? (license|v?[12])", r"license CECILL"],
    "cpl": [r"COMMON public license"],
    "dl-de": [r"DATENLIZENZ deutschland"],
    "ecl": [r"EDUCATIONAL community license"],
    "elastic": [r"ELASTIC license"],
    "epl-1": [r"ECLIPSE public license( version| v)? v?1", r"EPL v?1 0"],
    "epl-2": [r"ECLIPSE public license( version| v)? v?2", r"EPL v?2 0"],
    "etalab": [r"license OUVERTE", r"ETALAB open license"],
    "eupl": [r"EUROPEAN union public license", r"EUPL"],
    "free-art": [r"free ART license", r"license art LIBRE"],
    "gfdl": [r"GNU (free documentation license|fdl)", r"GFDL"],
    "gpl-1": [r"(gnu )?GENERAL public license( version| v)? v?1"],
    "gpl-2": [
        r"(gnu )?GENERAL public license( gpl)?( version| v)? v?2",
        r"version 2 of the GNU general public license",
        r"GPL( version| v)? v?2",
        r"GPLV2",
    ],
    "gpl-3": [
        r"(gnu )?GENERAL public license( gpl)?( version| v)? v?3",
        r"version 3 of the GNU general public license",
        r"GPL( version| v)? v?3",
        r"GPLV3",
    ],
    "hippocratic": [r"HIPPOCRATIC license"],
    "isc": [r"ISC licensed?", r"license ISC"],
    "lgpl-2": [
        r"(gnu )?(lesser|library) GENERAL public license( lgpl)?( version| v)? v?2",
        r"LGPL( version| v)? v?2",
        r"LGPLV2",
    ],
    "lgpl-3": [
        r"(gnu )?LESSER (general public license|gpl)( lgpl)?( version| v)? v?3",
        r"LGPL( version| v)? v?3",
        r"LGPLV3",
    ],
    "lppl": [r"LATEX project public license", r"LPPL"],
    "mit": [
        r"MIT( x11| expat)? (licensed?|lizenz)",
        r"(license|licencia) MIT",
        r"EXPAT license",
    ],
    "mit-0": [r"MIT no attribution", r"MIT 0 license"],
    "mpl-1": [r"MOZILLA public license( version| v)? v?1", r"MPL v?1 [01]"],
    "mpl-2": [r"MOZILLA public license( version| v)? v?2", r"MPL v?2 0", r"MPLV2"],
    "ms-pl": [r"MICROSOFT (public|permissive) license"],
    "ms-rl": [r"microsoft RECIPROCAL license"],
    "mulan": [r"MULAN (permissive software license|psl)"],
    "ncsa": [r"NCSA open source license"],
    "odbl": [r"open DATABASE license", r"ODBL"],
    "odc-by": [r"open data COMMONS attribution license", r"ODC by"],
    "ofl": [r"open FONT license", r"sil OFL"],
    "ogl": [r"open GOVERNMENT license"],
    "openrail": [r"OPENRAIL", r"RESPONSIBLE ai license"],
    "openssl": [r"OPENSSL license"],
    "osl": [r"open SOFTWARE license( version| v)? v?[123]", r"OSL [123] [01]"],
    "pddl": [r"public domain DEDICATION and license", r"odc PDDL"],
    "php": [r"PHP license"],
    "polyform": [r"POLYFORM (noncommercial|small business|shield|strict|perimeter)"],
    "postgresql": [r"POSTGRESQL license"],
    "psf": [r"PYTHON software foundation license", r"PSF license"],
    "ruby": [r"RUBY( s)? license"],
    "sspl": [r"SERVER side public license", r"SSPL"],
    "unicode": [r"UNICODE( inc)? license"],
    "unlicense": [r"(the|under) UNLICENSE"],
    "upl": [r"universal PERMISSIVE license"],
    "w3c": [r"W3C (software|document)( and document)?( notice and)? license"],
    "wtfpl": [r"WTFPL"],
    "zlib": [r"ZLIB( libpng)? license"],
    "zpl": [r"ZOPE public license"],
}

# Unversioned licence families and general rights statements.
STATEMENT_RULES = {
    "agpl": [r"(gnu )?AFFERO (general public license|gpl)", r"AGPL"],
    "all-rights-reserved": [
        r"all rights( are)? RESERVED",
        r"alle rechte VORBEHALTEN",
        r"tous( les)? DROITS r(é|e)serv(é|e)s",
        r"todos los derechos RESERVADOS",
        r"todos os direitos RESERVADOS",
        r"tutti i diritti( sono)? RISERVATI",
        r"alle rechten VOORBEHOUDEN",
    ],
    "apache": [r"APACHE( software)? licensed?"],
    "bsd": [r"BSD( style| like)? licensed?"],
    "creative-commons": [
        r"creative COMMONS (license|lizenz)",
        r"licen[cs](e|ia) creative COMMONS",
    ],
    "epl": [r"ECLIPSE public license"],
    "gpl": [
        r"(gnu )?GENERAL public license",
        r"(gnu|under|under the) GPL",
        r"GPL licensed?",
    ],
    "lgpl": [r"(gnu )?(lesser|library) GENERAL public license", r"LGPL"],
    "mpl": [r"MOZILLA public license"],
    "no-ai-training": [
        r"(may|must|shall) not be used (for|in) ~3 TRAINING"
        r" ~3 (ai|artificial intelligence|models?)",
        r"(may|must|shall) not be used to TRAIN ~3 (ai|artificial intelligence|models?)",
        r"text and data MINING ~6 (reserved|prohibited)",
    ],
    "no-redistribution": [
        r"(may|must|shall) not be (copied |reproduced )?(or )?REDISTRIBUTED",
        r"no part of this [^ ]+ may be REPRODUCED",
        r"unauthori[sz]ed (copying|reproduction|distribution) ~10 PROHIBITED",
    ],
    "non-commercial": [
        r"for( personal)? non COMMERCIAL (use|purposes) only",
        r"not for COMMERCIAL use",
        r"for( academic)? RESEARCH (use|purposes) only",
    ],
    "proprietary": [
        r"PROPRIETARY and confidential",
        r"confidential and PROPRIETARY",
        r"end user license AGREEMENT",
    ],
    "public-domain": [
        r"(released|placed|dedicated|is) (in|into|to) the public DOMAIN",
        r"ist GEMEINFREI",
        r"dans le DOMAINE public",
    ],
}

# Copyright or licensing hints that do not identify the terms.
HINT_RULES = {
    "copyright": [r"COPYRIGHT( c| ©)? (19|20)[0-9]{2}", r"protected by COPYRIGHT"],
    "other-license": [
        r"LICENSED under( the| an?)?( terms of the)? [^ ]+",
        r"some rights RESERVED",
    ],
}

# (rules, match confidence) pairs in descending order of priority.
TIERS = (
    (NEGATION_RULES, 0.0),
    (TAG_RULES, 1.0),
    (LICENSE_TEXT_RULES, 0.95),
    (NAME_RULES, 0.85),
    (STATEMENT_RULES, 0.6),
    (HINT_RULES, 0.3),
)

# Phrases reported at every occurrence, regardless of overlapping matches.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
